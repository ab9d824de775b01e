"""University table definitions for the base and full schemas.

``BASE_SCHEMA`` constrains only degrees, students, courses, enrolments and the student detail
tables, and allows any of their rows to be deleted. ``FULL_SCHEMA`` also constrains the tables that
track a course from enrolment to credits, and restricts deletes of rows those tables reference.
"""

from datetime import datetime

from rollbook.functions.payloads import IS_JSON_SQL
from rollbook.functions.terms import IS_TERM_SQL
from rollbook.functions.text import FULL_NAME_SQL
from rollbook.schema.constraints import (
    Check,
    Constraint,
    ForeignKey,
    InRange,
    MaxLength,
    NotNull,
    Unique,
    not_null,
)
from rollbook.schema.definition import NOW, Counter, Field, Table

PASS_MARK = 61
MAX_GRADE = 100
# The end of the academic year 2023/24.
YEAR_END = datetime(2024, 7, 1)

ENROLMENT_KEY = ["student_id", "course_id", "term"]
STUDENT_COURSE_KEY = ["student_id", "course_id"]
STUDENT_DEGREE_KEY = ["student_id", "degree_id"]


def _identity_field(name: str) -> Field:
    return Field(name, "bigint", counter=Counter(name))


def _tinyint_range(column: str) -> InRange:
    return InRange(column, 0, 255)


def _index_by_name(*tables: Table) -> dict[str, Table]:
    return {table.name: table for table in tables}


DEGREES = Table(
    "degrees",
    (_identity_field("degree_id"), Field("degree_name", "string")),
    (NotNull("degree_name"), MaxLength("degree_name", 80), Unique(("degree_name",))),
)

COURSES = Table(
    "courses",
    (
        _identity_field("course_id"),
        Field("course_name", "string"),
        Field("credits", "smallint"),
        Field("course_code", "bigint", counter=Counter("course_code", start=1000)),
        Field("degree_id", "bigint"),
        Field("required_course_id", "bigint"),
        Field("credits_needed", "smallint", default="0"),
    ),
    (
        *not_null("course_name", "credits"),
        MaxLength("course_name", 100),
        _tinyint_range("credits"),
        Check("credits", "{0} BETWEEN 1 AND 10", ("credits",)),
        Unique(("course_name",)),
    ),
)

_DEGREE_SET_NULL_FK = ForeignKey("degree_id", "degrees", on_delete="set null")

STUDENTS = Table(
    "students",
    (
        _identity_field("student_id"),
        Field("first_name", "string"),
        Field("last_name", "string"),
        Field("email", "string"),
        Field("phone", "string"),
        Field("age", "smallint"),
        Field("active", "boolean", default="true"),
        Field("degree_id", "bigint"),
        Field("languages", "array<struct<language string, level string>>"),
        Field("handles", "array<struct<twitter string, instagram string>>"),
        Field(
            "full_name",
            "string",
            computed=FULL_NAME_SQL,
            inputs=("first_name", "last_name"),
        ),
    ),
    (
        *not_null("first_name", "last_name", "age", "active"),
        MaxLength("first_name", 60),
        MaxLength("last_name", 60),
        MaxLength("email", 120),
        _tinyint_range("age"),
        Check("age", "{0} >= 16", ("age",)),
        Unique(("email",)),
        _DEGREE_SET_NULL_FK,
    ),
)

_STUDENT_CASCADE_FK = ForeignKey("student_id", "students", on_delete="cascade")

ENROLMENTS = Table(
    "enrolments",
    (
        _identity_field("enrolment_id"),
        Field("student_id", "bigint"),
        Field("course_id", "bigint"),
        Field("term", "string"),
    ),
    (
        *not_null(*ENROLMENT_KEY),
        Check("term", IS_TERM_SQL, ("term",)),
        Unique(tuple(ENROLMENT_KEY)),
        _STUDENT_CASCADE_FK,
        ForeignKey("course_id", "courses", on_delete="cascade"),
    ),
)

STUDENT_LANGUAGES = Table(
    "student_languages",
    (
        Field("student_id", "bigint"),
        Field("language", "string"),
        Field("level", "string"),
    ),
    (
        *not_null("language", "level"),
        MaxLength("language", 40),
        MaxLength("level", 20),
        Unique(("student_id", "language")),
        _STUDENT_CASCADE_FK,
    ),
)

STUDENT_HANDLES = Table(
    "student_handles",
    (
        Field("student_id", "bigint"),
        Field("twitter", "string"),
        Field("instagram", "string"),
    ),
    (MaxLength("twitter", 50), MaxLength("instagram", 50), _STUDENT_CASCADE_FK),
)

CONTACTS = Table(
    "contacts",
    (_identity_field("contact_id"), Field("email", "string"), Field("phone", "string")),
    (MaxLength("email", 120), MaxLength("phone", 20), Unique(("email",))),
)

COURSE_DEGREES = Table(
    "course_degrees",
    (Field("course_id", "bigint"), Field("degree_id", "bigint")),
    may_repeat_rows=True,
)

GRADE_SHEETS = Table(
    "grade_sheets",
    (
        _identity_field("sheet_id"),
        Field("enrolment_id", "bigint"),
        Field("grade", "smallint", default="0"),
    ),
)

APPROVALS = Table(
    "approvals",
    (
        _identity_field("approval_id"),
        Field("course_id", "bigint"),
        Field("student_id", "bigint"),
        Field("passed", "boolean", default="false"),
        Field("created_at", "timestamp_ntz", default=NOW),
        Field("passed_at", "timestamp_ntz"),
    ),
)

CREDIT_LEDGER = Table(
    "credit_ledger",
    (
        _identity_field("ledger_id"),
        Field("student_id", "bigint"),
        Field("degree_id", "bigint"),
        # Input files store 32-bit balances. They are widened on read so additions cannot overflow.
        Field("total_credits", "bigint"),
    ),
)

ACTIVITIES = Table(
    "activities",
    (
        Field("activity_id", "bigint"),
        Field("activity_name", "string"),
        Field("description", "string"),
        Field("score", "decimal(4,2)"),
        Field("starts_at", "timestamp_ntz", default=NOW),
        Field("ends_at", "timestamp_ntz"),
        Field("enrolment_id", "bigint"),
        Field("sheet_id", "bigint"),
        Field("load_no", "int"),
        Field("batch_id", "bigint"),
    ),
    may_repeat_rows=True,
)

CHANGE_REQUESTS = Table(
    "change_requests",
    (
        Field("request_id", "bigint"),
        Field("load_no", "int"),
        Field("batch_id", "bigint"),
        Field("action", "string"),
        Field("student_id", "bigint"),
        Field("course_id", "bigint"),
        Field("degree_id", "bigint"),
        Field("sheet_id", "bigint"),
        Field("term", "string"),
        Field("grade", "smallint"),
        Field("passed", "boolean"),
        Field("course_name", "string"),
        Field("credits", "smallint"),
        Field(
            "person",
            "struct<first_name string, last_name string, email string, age smallint,"
            " active boolean, degree_name string>",
        ),
        Field("named_fields", "array<string>"),
    ),
    may_repeat_rows=True,
)

EVENT_CHANGES = Table(
    "event_changes",
    (
        Field("change_id", "bigint"),
        Field("event_id", "bigint"),
        Field("op", "string"),
        Field("changed_at", "timestamp_ntz"),
        Field("payload", "string"),
        Field("load_no", "int"),
    ),
    (Check("json", IS_JSON_SQL, ("payload",)),),
    may_repeat_rows=True,
)

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("record_id", "bigint"),
        Field("event_time", "string"),
        Field("action_group", "string"),
        Field("action", "string"),
        Field("database_name", "string"),
        Field("principal", "string"),
        Field("grantee", "string"),
        Field("role_name", "string"),
        Field("schema_name", "string"),
        Field("object_name", "string"),
        Field("object_type", "string"),
        Field("refers_to", "array<string>"),
        Field("detail", "string"),
    ),
    may_repeat_rows=True,
)

# These mappings are in dependency order: parent tables precede their children.
RECORD_TABLES = _index_by_name(
    DEGREES,
    COURSES,
    STUDENTS,
    ENROLMENTS,
    COURSE_DEGREES,
    GRADE_SHEETS,
    APPROVALS,
    CREDIT_LEDGER,
)
FEED_TABLES = _index_by_name(ACTIVITIES, CHANGE_REQUESTS, EVENT_CHANGES, AUDIT_LOG)
INPUT_TABLES = RECORD_TABLES | FEED_TABLES
BASE_SCHEMA = INPUT_TABLES | _index_by_name(
    STUDENT_LANGUAGES, STUDENT_HANDLES, CONTACTS
)

# Rules that an upgrade tries to apply to a base-schema store: rule name -> (table, constraints).
UPGRADE_RULES: dict[str, tuple[str, list[Constraint]]] = {
    "student_degree": ("students", [NotNull("degree_id")]),
    "course_degree": (
        "courses",
        [NotNull("degree_id"), ForeignKey("degree_id", "degrees")],
    ),
    "prerequisite_differs": (
        "courses",
        [Check("prerequisite", "{0} <> {1}", ("required_course_id", "course_id"))],
    ),
    "listing_key": ("course_degrees", [Unique(("course_id", "degree_id"))]),
    "enrolment_id": ("enrolments", [Unique(("enrolment_id",))]),
    "approval_pair": ("approvals", [Unique(tuple(STUDENT_COURSE_KEY))]),
    "ledger_pair": ("credit_ledger", [Unique(tuple(STUDENT_DEGREE_KEY))]),
    "grade_range": (
        "grade_sheets",
        [_tinyint_range("grade"), Check("grade", f"{{0}} <= {MAX_GRADE}", ("grade",))],
    ),
    "activity_dates": (
        "activities",
        [Check("dates", "{0} >= {1}", ("ends_at", "starts_at"))],
    ),
}

_STUDENT_FK = ForeignKey("student_id", "students")
_COURSE_FK = ForeignKey("course_id", "courses")
_DEGREE_FK = ForeignKey("degree_id", "degrees")
_ENROLMENT_FK = ForeignKey("enrolment_id", "enrolments")

# Constraints that the full schema declares in addition to the upgrade rules.
_ADDITIONAL_CONSTRAINTS: dict[str, list[Constraint]] = {
    "students": [MaxLength("phone", 20), _DEGREE_FK],
    "courses": [
        _tinyint_range("credits_needed"),
        ForeignKey("required_course_id", "courses"),
    ],
    "enrolments": [MaxLength("term", 6)],
    "course_degrees": [_COURSE_FK, _DEGREE_FK],
    "grade_sheets": [_ENROLMENT_FK],
    "approvals": [_STUDENT_FK, _COURSE_FK],
    "credit_ledger": [_STUDENT_FK, _DEGREE_FK],
    "activities": [
        *not_null("activity_name", "starts_at", "enrolment_id", "sheet_id"),
        MaxLength("activity_name", 50),
        MaxLength("description", 150),
        _ENROLMENT_FK,
    ],
}


def _build_full_schema() -> dict[str, Table]:
    tables = BASE_SCHEMA | _index_by_name(
        STUDENTS.without_constraints(_DEGREE_SET_NULL_FK)
    )
    for name, constraints in (
        *UPGRADE_RULES.values(),
        *_ADDITIONAL_CONSTRAINTS.items(),
    ):
        tables[name] = tables[name].with_constraints(*constraints)
    return tables


FULL_SCHEMA = _build_full_schema()
