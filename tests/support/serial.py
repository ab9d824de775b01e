"""Row-by-row reference implementation of the business rules, for jobs that SQL cannot verify."""

import re
from collections import Counter, defaultdict
from copy import deepcopy

from tests.support.tables import NOW

ID_COLUMNS = {
    "degrees": "degree_id",
    "courses": "course_id",
    "students": "student_id",
    "enrolments": "enrolment_id",
    "grade_sheets": "sheet_id",
    "approvals": "approval_id",
    "credit_ledger": "ledger_id",
}
_EDITABLE_FIELDS = ("first_name", "last_name", "email", "age", "active")
_MAX_LENGTHS = {"first_name": 60, "last_name": 60, "email": 120, "degree_name": 80}


def normalise_text(text):
    return text and text.rstrip(" ").lower()


def exceeds_length(text, limit):
    return len((text or "").rstrip(" ")) > limit


def get_enrolment_key(row):
    return row["student_id"], row["course_id"], normalise_text(row["term"])


def group_into_batches(feed, *columns):
    """Deduplicate a feed by ID (its first column), sort by ID and group by ``columns``."""
    rows_by_id = {next(iter(row.values())): row for row in feed}
    batches = defaultdict(list)
    for _, row in sorted(rows_by_id.items()):
        batches[tuple(row[column] for column in columns)].append(
            defaultdict(lambda: None, row)
        )
    return batches


def _validate_person(fields):
    if any(value is None for name, value in fields.items() if name != "email"):
        return "null"
    if any(
        exceeds_length(fields.get(name), limit) for name, limit in _MAX_LENGTHS.items()
    ):
        return "length"
    return None if 16 <= fields.get("age", 16) <= 255 else "age"


def _first(**checks):
    return next((reason for reason, failed in checks.items() if failed), None)


class ReferenceRegistry:
    """In-memory tables, with a pair of methods per action to validate and apply a request."""

    def __init__(self, tables):
        self.tables = deepcopy(tables)
        self.last = {
            t: max((row[c] for row in tables[t]), default=0)
            for t, c in ID_COLUMNS.items()
        }
        self.last_code = max(
            (row["course_code"] for row in tables["courses"]), default=999
        )

    def find(self, table, **filters):
        return [
            row
            for row in self.tables[table]
            if all(row[c] == v for c, v in filters.items())
        ]

    def alike(self, table, column, text):
        return [
            row
            for row in self.tables[table]
            if normalise_text(row[column]) == normalise_text(text)
        ]

    def insert(self, table, **row):
        self.last[table] += 1
        self.tables[table].append({ID_COLUMNS[table]: self.last[table], **row})
        return self.tables[table][-1]

    def remove(self, table, rows):
        self.tables[table] = [row for row in self.tables[table] if row not in rows]

    def enrolments_with_key(self, request):
        return [
            row
            for row in self.tables["enrolments"]
            if get_enrolment_key(row) == get_enrolment_key(request)
        ]

    def approvals_of(self, row):
        return self.find(
            "approvals", student_id=row["student_id"], course_id=row["course_id"]
        )

    def any_followed(self, enrolments):
        return any(
            self.find(table, enrolment_id=row["enrolment_id"])
            for row in enrolments
            for table in ("grade_sheets", "activities")
        )

    def set_approval(self, approval, passed):
        if passed and not approval["passed"]:
            course_degrees = self.find(
                "course_degrees", course_id=approval["course_id"]
            )
            for course in self.find("courses", course_id=approval["course_id"]):
                for degree_id in {row["degree_id"] for row in course_degrees}:
                    self.credit(approval["student_id"], degree_id, course["credits"])
        approval["passed"] = passed

    def credit(self, student_id, degree_id, credits):
        ledger_key = {"student_id": student_id, "degree_id": degree_id}
        if credits is not None:
            if not self.find("credit_ledger", **ledger_key):
                self.insert("credit_ledger", **ledger_key, total_credits=0)
            self.find("credit_ledger", **ledger_key)[0]["total_credits"] += credits

    @staticmethod
    def person(request):
        """Return the person fields that the request sets."""
        payload = defaultdict(lambda: None, request["person"] or {})
        updates = {
            name: payload[name]
            for name in _EDITABLE_FIELDS
            if name in (request["named_fields"] or [])
        }
        if request["action"] == "admit":
            return (
                {name: payload[name] for name in (*_MAX_LENGTHS, "age")}
                | {"active": True}
                | updates
            )
        return updates

    def own_fault(self, request):
        match request["action"]:
            case "enrol" if None not in get_enrolment_key(request):
                return _first(
                    term=not re.fullmatch(
                        "[12][0-9]s[12]", normalise_text(request["term"])
                    )
                )
            case "enrol" | "withdraw":
                return _first(null=None in get_enrolment_key(request))
            case "set_grade":
                return _first(grade=request["grade"] not in range(101))
            case "set_passed":
                return _first(null=request["passed"] is None)
            case "admit" | "edit_student":
                return _validate_person(self.person(request))
            case "add_course":
                return _first(
                    null=None
                    in (
                        request["course_name"],
                        request["credits"],
                        request["degree_id"],
                    ),
                    length=exceeds_length(request["course_name"], 100),
                    credits=request["credits"] not in range(1, 11),
                )
        return None

    def claims(self, request):
        """Return the request's keys that must be unique within its batch."""
        emails = {
            (normalise_text(value),)
            for name, value in self.person(request).items()
            if name == "email"
        }
        return {
            "enrol": {get_enrolment_key(request)},
            "withdraw": {get_enrolment_key(request)},
            "admit": emails,
            "edit_student": emails | {request["student_id"]},
            "add_course": {normalise_text(request["course_name"])},
            "delete_student": {request["student_id"]},
            "delete_course": {request["course_id"]},
            "delete_degree": {request["degree_id"]},
        }.get(request["action"], set())

    def judge_enrol(self, request):
        courses = self.find("courses", course_id=request["course_id"])
        required_credits = [
            row["credits_needed"]
            for row in courses
            if row["credits_needed"] is not None
        ]
        balances = self.find("credit_ledger", student_id=request["student_id"])
        return _first(
            student=not self.find("students", student_id=request["student_id"]),
            course=not courses,
            enrolled=self.enrolments_with_key(request),
            credits=any(
                row["total_credits"] < minimum
                for row in balances
                for minimum in required_credits
            ),
        )

    def enrol(self, request):
        pair = {name: request[name] for name in ("student_id", "course_id")}
        enrolment = self.insert(
            "enrolments", **pair, term=normalise_text(request["term"]).upper()
        )
        self.insert("grade_sheets", enrolment_id=enrolment["enrolment_id"], grade=0)
        if not self.approvals_of(request):
            self.insert(
                "approvals", **pair, passed=False, created_at=NOW, passed_at=None
            )

    def judge_withdraw(self, request):
        enrolments = self.enrolments_with_key(request)
        return _first(
            enrolment=not enrolments, restricted=self.any_followed(enrolments)
        )

    def withdraw(self, request):
        self.remove("enrolments", self.enrolments_with_key(request))

    def judge_set_grade(self, request):
        return _first(sheet=not self.find("grade_sheets", sheet_id=request["sheet_id"]))

    def set_grade(self, request):
        (sheet,) = self.find("grade_sheets", sheet_id=request["sheet_id"])
        sheet["grade"] = request["grade"]
        for enrolment in self.find("enrolments", enrolment_id=sheet["enrolment_id"]):
            for approval in self.approvals_of(enrolment):
                if sheet["grade"] >= 61 and not approval["passed"]:
                    self.set_approval(approval, True)
                    approval["passed_at"] = NOW

    def judge_set_passed(self, request):
        return _first(approval=not self.approvals_of(request))

    def set_passed(self, request):
        for approval in self.approvals_of(request):
            self.set_approval(approval, request["passed"])

    def judge_admit(self, request):
        return _first(
            email=self.alike("students", "email", self.person(request)["email"])
        )

    def admit(self, request):
        person = self.person(request)
        degree_name = person.pop("degree_name")
        degrees = self.alike("degrees", "degree_name", degree_name)
        degree = (
            degrees[0] if degrees else self.insert("degrees", degree_name=degree_name)
        )
        self.insert("students", **person, degree_id=degree["degree_id"])

    def judge_edit_student(self, request):
        fields = self.person(request)
        email_matches = (
            self.alike("students", "email", fields["email"])
            if "email" in fields
            else []
        )
        return _first(
            student=not self.find("students", student_id=request["student_id"]),
            email=any(
                row["student_id"] != request["student_id"] for row in email_matches
            ),
        )

    def edit_student(self, request):
        self.find("students", student_id=request["student_id"])[0].update(
            self.person(request)
        )

    def judge_add_course(self, request):
        return _first(
            degree=not self.find("degrees", degree_id=request["degree_id"]),
            name=self.alike("courses", "course_name", request["course_name"]),
        )

    def add_course(self, request):
        self.last_code += 1
        fields = {
            name: request[name] for name in ("course_name", "credits", "degree_id")
        }
        prerequisites = {"required_course_id": None, "credits_needed": 0}
        self.insert("courses", **fields, **prerequisites, course_code=self.last_code)

    def judge_delete_student(self, request):
        key = {"student_id": request["student_id"]}
        return _first(
            student=not self.find("students", **key),
            restricted=any(
                self.find(table, **key) for table in ("approvals", "credit_ledger")
            )
            or self.any_followed(self.find("enrolments", **key)),
        )

    def delete_student(self, request):
        for table in ("students", "enrolments"):
            self.remove(table, self.find(table, student_id=request["student_id"]))

    def judge_delete_course(self, request):
        key = {"course_id": request["course_id"]}
        dependent_courses = self.find(
            "courses", required_course_id=request["course_id"]
        )
        return _first(
            course=not self.find("courses", **key),
            restricted=any(
                self.find(table, **key) for table in ("approvals", "course_degrees")
            )
            or any(
                row["course_id"] != request["course_id"] for row in dependent_courses
            )
            or self.any_followed(self.find("enrolments", **key)),
        )

    def delete_course(self, request):
        for table in ("courses", "enrolments"):
            self.remove(table, self.find(table, course_id=request["course_id"]))

    def judge_delete_degree(self, request):
        key = {"degree_id": request["degree_id"]}
        child_tables = ("students", "courses", "course_degrees", "credit_ledger")
        return _first(
            degree=not self.find("degrees", **key),
            restricted=any(self.find(table, **key) for table in child_tables),
        )

    def delete_degree(self, request):
        self.remove("degrees", self.find("degrees", degree_id=request["degree_id"]))


def replay_serially(registry):
    """Apply change requests in atomic batches and return ``(request_id, reason, accepted)`` tuples."""
    batches = group_into_batches(
        registry.tables["change_requests"], "load_no", "batch_id", "action"
    )
    results = []
    for rows in sorted(
        batches.values(), key=lambda r: (r[0]["load_no"], r[0]["request_id"])
    ):
        seen_keys, reasons = set(), {}
        for row in rows:
            reason = registry.own_fault(row)
            if not reason:
                reason = _first(repeat=seen_keys & registry.claims(row))
                seen_keys |= registry.claims(row)
            reasons[row["request_id"]] = reason or getattr(
                registry, f"judge_{row['action']}"
            )(row)
        accepted = not any(reasons.values())
        for row in rows if accepted else []:
            getattr(registry, row["action"])(row)
        results += [
            (request_id, reason, accepted) for request_id, reason in reasons.items()
        ]
    return results


def apply_enrolment_batch(registry, forms):
    """Validate forms against one snapshot, apply the valid ones and return rejection reasons per form."""
    reasons = {
        row["request_id"]: registry.own_fault(row) or registry.judge_enrol(row)
        for rows in forms.values()
        for row in rows
    }

    def get_valid_form_rows():
        valid_forms = [
            f
            for f in forms.values()
            if not any(reasons[row["request_id"]] for row in f)
        ]
        return sorted(
            (row for form in valid_forms for row in form),
            key=lambda row: row["request_id"],
        )

    seen_keys = set()
    for row in get_valid_form_rows():
        reasons[row["request_id"]] = _first(repeat=get_enrolment_key(row) in seen_keys)
        seen_keys.add(get_enrolment_key(row))
    for row in get_valid_form_rows():
        registry.enrol(row)
    return {
        form: [reasons[row["request_id"]] for row in rows]
        for form, rows in forms.items()
    }


def apply_upload_load(registry, uploads, is_valid=lambda row: True):
    """Append one load's valid uploads and return the number of rows over the score cap per upload."""
    sheet_totals = Counter()
    for row in registry.tables["activities"]:
        if row["sheet_id"] is not None:
            sheet_totals[row["sheet_id"]] += row["score"] or 0
    over_cap_counts = {}
    for upload, rows in uploads.items():
        scored_rows = [row for row in rows if row["score"] is not None]
        over_cap_counts[upload] = sum(
            sheet_totals[row["sheet_id"]] + row["score"] > 100 for row in scored_rows
        )
        if not over_cap_counts[upload] and all(map(is_valid, rows)):
            registry.tables["activities"] += rows
    return over_cap_counts


def close(registry):
    """Recompute the grade of every sheet with scores, updating approvals and credits to match."""
    for sheet in registry.tables["grade_sheets"]:
        activities = registry.find("activities", sheet_id=sheet["sheet_id"])
        scores = [int(row["score"]) for row in activities if row["score"] is not None]
        if scores:
            registry.set_grade(
                {"sheet_id": sheet["sheet_id"], "grade": min(sum(scores), 100)}
            )
