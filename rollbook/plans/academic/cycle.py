"""Run the full academic cycle against a single store, one term at a time."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.numbers import zero_if_null
from rollbook.functions.terms import is_term, normalize_term, term_from_timestamp
from rollbook.functions.times import resolve_run_time, timestamp_literal
from rollbook.operators.joins import anti_join, union_all
from rollbook.plans.academic.activities import ingest_loads, split_loads
from rollbook.plans.academic.closing import close
from rollbook.plans.academic.enrolment import enrol
from rollbook.plans.inbox import filter_by_actions, claim_pending_requests
from rollbook.sources.inputs import create_dataframe
from rollbook.sources.scratch import scratch_scope
from rollbook.store import Change, Store

LOG = "cycle_log"
UPCOMING = "upcoming"

_JOB_NAME = "run_academic_cycle"
_METRIC_COLUMNS = [
    "requests",
    "enrolled",
    "short_of_credits",
    "activities",
    "activities_accepted",
    "credits_added",
]
_LOG_SCHEMA = "term string, " + ", ".join(f"{name} bigint" for name in _METRIC_COLUMNS)


def _group_loads_by_term(
    activities: DataFrame, now: datetime, deduplicated_loads: Iterable[DataFrame] = ()
) -> dict[str, list[int]]:
    """Map each term to its load numbers, in order.

    A load is assigned to the term in which most of its activities start; ties go to the later term.
    A load with no start times is assigned to the current term. ``deduplicated_loads`` are
    additional loads that have no duplicates, so they are counted without shuffling their rows.
    """
    start_cols = ["activity_id", "load_no", F.to_date("starts_at").alias("day")]
    start_dfs = [
        activities.select(start_cols).distinct(),
        *(load.select(start_cols) for load in deduplicated_loads),
    ]
    daily_counts = union_all(start_dfs).groupBy("load_no", "day").count()
    by_term = daily_counts.groupBy("load_no", term_from_timestamp("day").alias("term"))
    term_counts = by_term.agg(F.sum("count").alias("activities"))
    most_common_term = F.max(
        F.when(F.col("term").isNotNull(), F.struct("activities", "term"))
    )["term"]
    load_terms = term_counts.groupBy("load_no").agg(
        F.coalesce(most_common_term, term_from_timestamp(timestamp_literal(now)))
    )
    loads_by_term: dict[str, list[int]] = {}
    for load_no, term in sorted(load_terms.collect()):
        # Assign late-arriving loads to the latest term seen so far, so terms never go backwards.
        loads_by_term.setdefault(max([term, *loads_by_term]), []).append(load_no)
    return loads_by_term


def _log_term_metrics(change: Change, term: str, metrics: DataFrame) -> None:
    empty_log = create_dataframe(change.store.spark, [], _LOG_SCHEMA)
    change.append(LOG, union_all([empty_log, metrics.withColumn("term", F.lit(term))]))


def _process_term_enrolments(store: Store, term: str, now: datetime) -> None:
    """Process pending enrolment batches, skipping any with a request for a later term."""
    requests = filter_by_actions(store.input("change_requests"), "enrol")
    if term != UPCOMING:
        requests = anti_join(
            requests,
            requests.filter(is_term() & (normalize_term() > term)),
            ["batch_id"],
        )
    with scratch_scope(store.spark), store.change(_JOB_NAME) as change:
        outcomes = enrol(
            change, claim_pending_requests(change, "enrol", inbox=requests), now
        )
        metrics = outcomes.agg(
            F.count("*").alias("requests"),
            F.count_if("accepted").alias("enrolled"),
            F.count_if(F.col("reason") == "credits").alias("short_of_credits"),
        )
        _log_term_metrics(change, term, metrics)


def _ingest_term_loads(store: Store, term: str, loads: dict[int, DataFrame]) -> None:
    with scratch_scope(store.spark), store.change(_JOB_NAME) as change:
        metrics = ingest_loads(change, loads, cap_only=False).written.agg(
            F.count("*").alias("activities"),
            F.count_if(F.col("reasons").isNull()).alias("activities_accepted"),
        )
        _log_term_metrics(change, term, metrics)


def _close_term(store: Store, term: str, last_load: int, now: datetime) -> None:
    with scratch_scope(store.spark), store.change(_JOB_NAME) as change:
        awards = close(change, now)
        change.draft.last_loads["closed"] = last_load
        if awards is not None:
            _log_term_metrics(
                change,
                term,
                awards.agg(zero_if_null(F.sum("credits_added")).alias("credits_added")),
            )


def run_academic_cycle(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """For each term with scores, process enrolments, ingest its loads under the cap and close it.

    Each enrolment is checked against the credits from previously closed terms. Batches for later
    terms are processed last, under the term 'upcoming'. Each step commits separately, and a restart
    resumes after the last committed step. Returns one row of metrics per term, with ``closed``
    indicating whether the close succeeded.
    """
    store = Store(spark, input_dir, store_dir)
    now = resolve_run_time(now)

    def is_pending(step: str, load_no: int) -> bool:
        return load_no > store.manifest.last_loads.get(step, load_no - 1)

    activities = store.input("activities")
    is_ingested = is_true(
        F.col("load_no") <= F.lit(store.manifest.last_loads.get("activities"))
    )
    with scratch_scope(spark):
        new_loads = split_loads(activities.filter(~is_ingested))
        for term, load_numbers in _group_loads_by_term(
            activities.filter(is_ingested), now, new_loads.values()
        ).items():
            if is_pending("closed", load_numbers[-1]):
                _process_term_enrolments(store, term, now)
                if pending_loads := {
                    load_no: new_loads[load_no]
                    for load_no in load_numbers
                    if load_no in new_loads
                }:
                    _ingest_term_loads(store, term, pending_loads)
                _close_term(store, term, load_numbers[-1], now)
        _process_term_enrolments(store, UPCOMING, now)
    totals = [zero_if_null(F.sum(name)).alias(name) for name in _METRIC_COLUMNS]
    is_closed = (F.count("credits_added") > 0).alias("closed")
    return store.table(LOG).groupBy("term").agg(*totals, is_closed)
