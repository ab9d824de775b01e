"""Edit course prerequisites and list courses under additional degrees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.operators.changes import find_missing_keys, update_from
from rollbook.operators.joins import (
    flag_parent_exists,
    select_ids_as,
    lookup,
    union_all,
)
from rollbook.operators.ordering import latest_per_group
from rollbook.plans.academic.catalogue import seed_prerequisites
from rollbook.plans.academic.gates import (
    credit_requirements,
    has_insufficient_credits,
    min_balance_per_student,
)
from rollbook.plans.inbox import get_distinct_requests
from rollbook.schema.constraints import InRange
from rollbook.schema.university import FULL_SCHEMA
from rollbook.sources.inputs import create_dataframe
from rollbook.sources.scratch import materialize
from rollbook.store import Change, Store

PREREQUISITE_COLUMNS = ["required_course_id", "credits_needed"]
LISTING_KEY = ["course_id", "degree_id"]

_EDIT_SCHEMA = (
    "place int, course_id bigint, required_course_id bigint, credits_needed bigint"
)


def _validate_edits(edits: DataFrame, courses: DataFrame) -> DataFrame:
    (range_rule,) = (
        r for r in FULL_SCHEMA["courses"].rules(InRange) if r.column == "credits_needed"
    )
    required_id = F.col("required_course_id")
    reason = first_matching_label(
        {
            "unknown": ~F.col("known"),
            "self": required_id == F.col("course_id"),
            "course": required_id.isNotNull() & ~F.col("known_requirement"),
            "range": range_rule.broken(),
        }
    )
    flagged = flag_parent_exists(edits, courses, "course_id", "known")
    flagged = flag_parent_exists(
        flagged, courses, "required_course_id", "known_requirement"
    )
    return materialize(flagged.select(*edits.columns, reason.alias("reason")))


def _validate_listings(listings: DataFrame, store: Store) -> DataFrame:
    flagged = flag_parent_exists(
        listings.distinct(), store.table("courses"), "course_id", "course"
    )
    flagged = flag_parent_exists(flagged, store.table("degrees"), "degree_id", "degree")
    reason = first_matching_label(
        {parent: ~F.col(parent) for parent in ("course", "degree")}
    )
    return materialize(flagged.select(*LISTING_KEY, reason.alias("reason")))


def _append_rejected_rows(change: Change, table: str, validated: DataFrame) -> None:
    rejected = validated.filter(F.col("reason").isNotNull())
    store = change.store
    change.append(
        table, rejected.subtract(store.table(table)) if store.holds(table) else rejected
    )


def _build_course_overview(
    store: Store, edits: DataFrame, added_listings: DataFrame
) -> DataFrame:
    """Return each course's prerequisites with counts of its listings and blocked requests."""
    courses = store.table("courses")
    requests = get_distinct_requests(store.input("change_requests"), "enrol")
    requests = lookup(requests, credit_requirements(courses), ["course_id"], "inner")
    min_balances = min_balance_per_student(store.table("credit_ledger"))
    metric_dfs = {
        "listings_added": added_listings,
        "listings": store.table("course_degrees").distinct(),
        "blocked_requests": lookup(
            requests, min_balances, ["student_id"], "inner"
        ).filter(has_insufficient_credits()),
    }
    counts = (
        union_all(
            df.select("course_id", F.lit(1).alias(name))
            for name, df in metric_dfs.items()
        )
        .groupBy("course_id")
        .agg(*[F.count(name).alias(name) for name in metric_dfs])
    )
    return (
        courses.join(
            latest_per_group(edits, ["course_id"], ["place"], ["reason"]),
            "course_id",
            "left",
        )
        .join(counts, "course_id", "left")
        .select("course_id", "reason", *PREREQUISITE_COLUMNS, *metric_dfs)
        .fillna(0, list(metric_dfs))
    )


def edit_curriculum(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    edits: Sequence[tuple[int, int | None, int | None]] | None = None,
    listings: Sequence[tuple[int, int]] | None = None,
) -> DataFrame:
    """Set course prerequisites and credit requirements, and list courses under additional degrees.

    ``edits`` are (course_id, required_course_id, credits_needed) tuples and ``listings`` are
    (course_id, degree_id) tuples. If both are omitted, the entire stored curriculum is revalidated:
    each course is reset to empty prerequisites and a listing under its owning degree, and its
    stored values are reapplied as edits.

    An edit is rejected if its course does not exist ('unknown'), it requires itself ('self') or a
    nonexistent course ('course'), or its credit requirement is out of range ('range'). A listing is
    rejected if its 'course' or 'degree' does not exist. Rejected rows are written to
    ``refused_prerequisites`` and ``refused_listings``. Enrolments and balances are not modified.
    Returns one row per course, with the number of requests that now fail the credit check.
    """
    store = Store(spark, input_dir, store_dir)
    courses = store.table("courses")
    existing_listings = store.table("course_degrees")
    with store.change("edit_curriculum") as change:
        if edits is None and listings is None:
            credits_bigint = F.col("credits_needed").cast("bigint")
            edits_df = courses.select(
                F.lit(0).alias("place"),
                "course_id",
                PREREQUISITE_COLUMNS[0],
                credits_bigint,
            )
            listings_df, courses = existing_listings, seed_prerequisites(courses)
            degrees = select_ids_as(store.table("degrees"), "degree_id")
            owner_listings = lookup(courses, degrees, ["degree_id"], "semi").select(
                *LISTING_KEY
            )
            existing_listings = change.replace(
                "course_degrees", owner_listings
            ).result()
        else:
            indexed_edits = [(index, *edit) for index, edit in enumerate(edits or [])]
            edits_df = create_dataframe(spark, indexed_edits, _EDIT_SCHEMA)
            listings_df = create_dataframe(
                spark, listings or [], "course_id bigint, degree_id bigint"
            )
        edits_df, listings_df = _validate_edits(edits_df, courses), _validate_listings(
            listings_df, store
        )
        _append_rejected_rows(change, "refused_prerequisites", edits_df.drop("place"))
        _append_rejected_rows(change, "refused_listings", listings_df)

        is_valid = F.col("reason").isNull()
        latest_edits = latest_per_group(
            edits_df.filter(is_valid), ["course_id"], ["place"], PREREQUISITE_COLUMNS
        ).drop("place")
        change.replace(
            "courses", update_from(courses, latest_edits, ["course_id"]).drop("before")
        )
        listings_write = change.append(
            "course_degrees",
            find_missing_keys(
                listings_df.filter(is_valid), existing_listings, LISTING_KEY
            ),
        )
    return _build_course_overview(store, edits_df, listings_write.result())
