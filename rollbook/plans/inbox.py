"""Read and claim change requests from the registry's inbox, which has at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.sources.inputs import create_dataframe
from rollbook.store import Change

HANDLED_REQUESTS_TABLE = "handled_requests"
ARRIVAL_ORDER = ["load_no", "request_id"]

# The columns that each action uses.
ACTION_COLUMNS = {
    "enrol": ("student_id", "course_id", "term"),
    "withdraw": ("student_id", "course_id", "term"),
    "set_grade": ("sheet_id", "grade"),
    "set_passed": ("student_id", "course_id", "passed"),
    "admit": ("person", "named_fields"),
    "edit_student": ("student_id", "person", "named_fields"),
    "add_course": ("course_name", "credits", "degree_id"),
    "delete_student": ("student_id",),
    "delete_course": ("course_id",),
    "delete_degree": ("degree_id",),
}


def filter_by_actions(inbox: DataFrame, *actions: str) -> DataFrame:
    """Filter the inbox to the given actions and the columns they use, keeping duplicates."""
    columns = dict.fromkeys(
        column for action in actions for column in ACTION_COLUMNS[action]
    )
    requests = inbox.filter(F.col("action").isin(*actions))
    return requests.select("request_id", "load_no", "batch_id", "action", *columns)


def get_distinct_requests(inbox: DataFrame, *actions: str) -> DataFrame:
    """Return the deduplicated requests for the given actions."""
    return filter_by_actions(inbox, *actions).distinct()


def mark_handled(
    change: Change, requests: DataFrame, handled_table: str = HANDLED_REQUESTS_TABLE
) -> DataFrame:
    """Mark deduplicated requests as handled by this change and return those not handled before.

    The marker is committed atomically with the requests' effects, so on a rerun, a restart or a
    late redelivery, each request is either unprocessed or fully applied. A job that applies only
    part of each request tracks its progress in its own ``handled_table``.
    """
    if change.store.holds(handled_table):
        requests = requests.join(
            change.store.table(handled_table), "request_id", "anti"
        )
    return change.append(
        handled_table, requests, extra=requests.drop("request_id").columns
    ).result()


def claim_pending_requests(
    change: Change, *actions: str, inbox: DataFrame | None = None
) -> DataFrame:
    """Claim pending requests for the given actions from ``inbox`` (default: the full inbox)."""
    inbox = change.store.input("change_requests") if inbox is None else inbox
    return mark_handled(change, get_distinct_requests(inbox, *actions))


def create_request_batch(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build one batch from ``rows``, with a null ``load_no`` and 1-based positions as request ids."""
    indexed_rows = [
        (request_id, None, 0, *row) for request_id, row in enumerate(rows, 1)
    ]
    metadata_schema = "request_id bigint, load_no int, batch_id bigint"
    return create_dataframe(spark, indexed_rows, f"{metadata_schema}, {schema}")
