"""Generate small random tables with frequent edge cases and key collisions.

All names, addresses, log records and malformed payloads are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

_EDGE_CASE_TERMS = [
    "24s2",
    "24S1  ",
    " 24S1",
    "24S1\n",
    "2024-S01",
    "",
    "30S1",
    "２４S1",
]
_DEGREE_NAMES = ["Física", "Law", "LAW ", "Art", "Music", "d" * 81]
_PAYLOADS = [
    '{"tipo":"audit","origen":"app"}',
    '{"tipo":"Audit ","origen":"m\\u00f3vil","id":2}',
    ' {"origen":7,"tipo":true}\n',
    '{"tipo":{"tipo":"inner"},"origen":["a"]}',
    '{"tipo":"{}","origen":"null"}',
    '{"Tipo":"x","tipo":null,"origen":""}',
    '[{"tipo":"listed"}]',
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "17",
    '"x"',
    "{",
    "{} x",
    "{},{}",
    "{'a':1}",
    '{"a":1,}',
    "[NaN]",
]
_LOG_TIMESTAMPS = [
    "2024-05-01 10:00:00.9999999",
    "2024-05-02 23:59:59",
    "2024-06-30 00:00:00.5",
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-05-01 24:00:00",
    "2024-05-01 05",
]
_LOG_GROUPS = {
    "GRANT": "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP",
    "DENY": "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP",
    "REVOKE": "DATABASE_OBJECT_PERMISSION_CHANGE_GROUP",
    "LOGIN_FAILED": "FAILED_DATABASE_AUTHENTICATION_GROUP",
}
_PERSON_FIELDS = ["first_name", "last_name", "email", "age", "active", "degree_name"]
_ACTION_WEIGHTS = {
    "enrol": 12,
    "withdraw": 5,
    "set_grade": 7,
    "set_passed": 6,
    "admit": 5,
    "edit_student": 5,
    "add_course": 3,
    "delete_student": 4,
    "delete_course": 3,
    "delete_degree": 2,
}

STUDENTS = 30
COURSES = 24
ENROLMENTS = 120
SHEETS = 100


class _RandomDataGenerator(random.Random):
    def mostly(self, common_values, edge_cases, edge_case_rate=0.15):
        return self.choice(
            list(edge_cases if self.random() < edge_case_rate else common_values)
        )

    def id_up_to(self, max_id, *edge_cases):
        """Return an existing ID or, occasionally, an ID just above ``max_id`` or an edge case."""
        return self.mostly(
            range(1, max_id + 1), [*range(max_id + 1, max_id + 5), *edge_cases]
        )

    def spelling(self, text):
        return self.mostly([text], [text.upper(), f"{text} "], 0.3)

    def delivered(self, rows):
        """Shuffle the rows and duplicate some to simulate at-least-once delivery."""
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))

    def person(self):
        email = self.spelling(f"s{self.randint(1, 45)}@example.com")
        return {
            "first_name": self.mostly(
                ["Ana", "ana ", "Íñigo", "Zoe"], [None, "", "n" * 61], 0.1
            ),
            "last_name": self.mostly(
                ["Lago", "LAGO  de la Sota", " Ríos-Paz ", "𠮷霧"],
                [None, "  ", "l" * 60 + "  "],
            ),
            "email": self.mostly([email], [None, None, "", "e" * 121]),
            "age": self.mostly(range(16, 40), [None, 15, 255, 300, -1, 32767], 0.1),
            "active": self.mostly([True], [False, False, None], 0.25),
        }

    def entries(self, first_field, second_field):
        """Return a nullable list of two-field structs with nulls, duplicates and overlong values."""
        texts = ["Es", "es ", "Én", None, "x" * 51]
        structs = [
            {first_field: self.choice(texts), second_field: self.choice(texts)}
            for _ in range(4)
        ]
        return self.mostly(
            [self.choices([*structs, None], k=self.randint(0, 5))], [None]
        )

    def term(self, *edge_cases):
        return self.mostly(["23S1", "24S1", "24S2"], [*_EDGE_CASE_TERMS, *edge_cases])

    def course(self):
        name = self.spelling(
            f"{self.mostly(['Logic'], ['Metadata'], 0.1)} {self.randint(1, 40)}"
        )
        return {
            "course_name": self.mostly([name], [None, "c" * 101], 0.1),
            "credits": self.mostly(range(1, 10), [None, 0, 10, 11, -2, 300]),
            "degree_id": self.mostly(range(1, 4), [None, 4, 7, 8]),
        }


def _generate_catalogue(rng):
    courses = [
        {
            "course_id": n,
            "course_code": 1000 + 2 * n,
            "required_course_id": rng.mostly(
                [None, n - 1, n - 1], [n, n + 1, n + 2, 99], 0.3
            ),
            "credits_needed": rng.mostly([0], [None, 3, 6, 10, 256, -1], 0.5),
            **rng.course(),
        }
        for n in range(1, COURSES + 1)
    ]
    course_degrees = [
        {
            "course_id": rng.mostly(range(1, 12), [99]),
            "degree_id": rng.mostly([1, 2, 3], [99]),
        }
        for _ in range(30)
    ]
    degrees = [
        {"degree_id": n, "degree_name": name} for n, name in enumerate(_DEGREE_NAMES, 1)
    ]
    return {"degrees": degrees, "courses": courses, "course_degrees": course_degrees}


def _generate_student_records(rng):
    def pick_student_course():
        return rng.mostly(range(1, 13), [13, 14, 99]), rng.mostly(
            range(1, 11), [11, 12, 99]
        )

    students = [
        {
            "student_id": n,
            "phone": rng.mostly(["555", "555 ", None], ["5" * 21]),
            "degree_id": rng.mostly([1, 1, 2, 3], [None, 4, 99]),
            "languages": rng.entries("language", "level"),
            "handles": rng.entries("twitter", "instagram"),
            **rng.person(),
        }
        for n in range(1, STUDENTS + 1)
    ]
    pairs = [pick_student_course() for _ in range(ENROLMENTS)]
    enrolments = [
        {"enrolment_id": n, "student_id": s, "course_id": c, "term": rng.term()}
        for n, (s, c) in enumerate(pairs, 1)
    ]
    sheets = [
        {
            "sheet_id": n,
            "enrolment_id": rng.mostly(range(1, ENROLMENTS + 1), [999], 0.05),
            "grade": rng.mostly([0, 45, 60, 61, 100], [-1, 101, 256]),
        }
        for n in range(1, SHEETS + 1)
    ]
    approvals = [
        {
            "approval_id": n,
            "student_id": s,
            "course_id": c,
            "passed": rng.random() < 0.3,
            "created_at": None,
            "passed_at": rng.mostly([None], [datetime(2023, 1, 9)], 0.3),
        }
        for n, (s, c) in enumerate(
            sorted({*pairs[20:], *(pick_student_course() for _ in range(9))}), 1
        )
    ]
    ledger_keys = {
        (pick_student_course()[0], rng.mostly([1, 2, 3], [99])) for _ in range(20)
    }
    ledger = [
        {
            "ledger_id": n,
            "student_id": s,
            "degree_id": d,
            "total_credits": rng.mostly(range(12), [-1, 2**31 - 1]),
        }
        for n, (s, d) in enumerate(sorted(ledger_keys), 1)
    ]
    return {
        "students": students,
        "enrolments": enrolments,
        "grade_sheets": sheets,
        "approvals": approvals,
        "credit_ledger": ledger,
    }


def _generate_activities(rng, sheets):
    rows = []
    for n in rng.sample(range(1, 2000), 450):
        sheet = rng.mostly(sheets, [sheets[0]], 0.2)
        load_no = rng.choice([1, 2, 5])
        start = datetime(2023, 8, 1) + timedelta(days=50 * load_no + rng.randint(0, 2))
        score = rng.mostly(
            ["12.50", "20.00", "30.99", "30.99"], [None, "-0.75", "60.00", "99.99"]
        )
        rows.append(
            {
                "activity_id": n,
                "activity_name": rng.mostly(["Essay", "Quiz"], [None, "a" * 51], 0.04),
                "description": rng.mostly(
                    [None, "Notes"], ["d" * 151, "d" * 150 + " "], 0.04
                ),
                "score": score and Decimal(score),
                "starts_at": rng.mostly([start], [None], 0.03),
                "ends_at": rng.mostly([None, start], [datetime(2024, 1, 1)], 0.1),
                "enrolment_id": rng.mostly(
                    [sheet["enrolment_id"]], [None, 7, 998], 0.05
                ),
                "sheet_id": rng.mostly([sheet["sheet_id"]], [None, 997], 0.04),
                "load_no": load_no,
                "batch_id": rng.randint(1, 90),
            }
        )
    return rng.delivered(rows)


def _generate_request_details(rng, action, enrolments):
    student_id = rng.id_up_to(STUDENTS, None)
    course_id = rng.id_up_to(COURSES, None)
    pair = {"student_id": rng.mostly(range(1, 7), [student_id], 0.3)}
    pair["course_id"] = rng.mostly(range(1, 8), [course_id], 0.3)
    degree_name = rng.mostly(
        ["law", "Música", "Music", "New", "new "], [None, "d" * 81], 0.1
    )
    person = {
        "person": rng.mostly(
            [rng.person() | {"degree_name": degree_name}], [None], 0.05
        ),
        "named_fields": rng.mostly(
            [rng.sample(_PERSON_FIELDS, 2), ["email"]], [None, [None]]
        ),
    }
    existing_key = dict(list(rng.choice(enrolments).items())[1:])
    return {
        "enrol": rng.mostly([pair | {"term": rng.term(None)}], [existing_key]),
        "withdraw": rng.mostly([existing_key], [pair | {"term": rng.term(None)}], 0.3),
        "set_grade": {
            "sheet_id": rng.mostly(range(SHEETS - 20, SHEETS + 9), [None]),
            "grade": rng.mostly([0, 60, 61, 100], [None, -1, 101]),
        },
        "set_passed": pair | {"passed": rng.mostly([True, True, False], [None])},
        "admit": person,
        "edit_student": person | {"student_id": student_id},
        "add_course": rng.course(),
        "delete_student": {"student_id": student_id},
        "delete_course": {"course_id": course_id},
        "delete_degree": {"degree_id": rng.mostly(range(3, 9), [None, 99])},
    }[action]


def _generate_requests(rng, enrolments):
    request_ids = iter(rng.sample(range(1, 5000), 1000))
    actions = rng.choices(list(_ACTION_WEIGHTS), list(_ACTION_WEIGHTS.values()), k=260)
    rows = []
    for batch_id, action in enumerate(actions, 1):
        batch = {"load_no": rng.randint(1, 3), "batch_id": batch_id, "action": action}
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            details = _generate_request_details(rng, action, enrolments)
            rows.append({"request_id": next(request_ids), **batch, **details})
    return rng.delivered(rows)


def _generate_event_changes(rng):
    rows = [
        {
            "change_id": n,
            "event_id": rng.mostly(range(2, 40), [1], 0.35),
            "op": rng.mostly(["insert", "update", "update", "delete"], ["merge"], 0.05),
            "changed_at": datetime(2024, 6, 1)
            + timedelta(microseconds=rng.randint(-6, 6)),
            "payload": rng.mostly(_PAYLOADS, _MALFORMED_PAYLOADS, 0.25),
            "load_no": rng.randint(1, 3),
        }
        for n in rng.sample(range(1, 900), 220)
    ]
    return rng.delivered(rows)


def _generate_audit_log(rng):
    def pick_name(*choices):
        return rng.mostly([rng.spelling(rng.choice(choices))], [None])

    roles = ["r1", "r2", "r3", "r4"]
    objects = ["enrolments", "a", "b", "c", "d", "é"]
    actions = [
        *_LOG_GROUPS,
        "GRANT",
        "GRANT",
        "ADD_MEMBER",
        "ADD_MEMBER",
        "DROP_MEMBER",
        "LOGIN",
    ]
    qualified_names = [
        f"{schema}.{table}" for schema in ("academic", "app") for table in objects
    ]
    rows = []
    for n in range(1, 400):
        action = rng.mostly(actions, ["CREATE"], 0.3)
        rows.append(
            {
                "record_id": n,
                "event_time": rng.mostly(_LOG_TIMESTAMPS, _MALFORMED_TIMESTAMPS, 0.3),
                "action_group": _LOG_GROUPS.get(action, "OTHER_GROUP"),
                "action": action,
                "database_name": rng.choice(["north", "north", "North", "south"]),
                "principal": pick_name("admin", "josé", "batch"),
                "grantee": pick_name(*roles, *(f"u{k}" for k in range(12))),
                "role_name": pick_name(*roles),
                "schema_name": pick_name("academic", "app"),
                "object_name": pick_name(*objects),
                "object_type": rng.mostly(["U", "V", "V", "SN"], ["P", "u", None]),
                "refers_to": rng.mostly(
                    [[pick_name(*qualified_names, "x.y") for _ in range(3)]], [None]
                ),
            }
        )
    return rng.delivered(rows)


def generate_messy_tables(seed):
    """Generate all input tables as lists of dicts, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = _generate_catalogue(rng) | _generate_student_records(rng)
    return tables | {
        "activities": _generate_activities(rng, tables["grade_sheets"]),
        "change_requests": _generate_requests(rng, tables["enrolments"]),
        "event_changes": _generate_event_changes(rng),
        "audit_log": _generate_audit_log(rng),
    }
