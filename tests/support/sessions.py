"""Helpers for overriding Spark configuration and inspecting plans, shuffles and writes."""

from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rollbook.sources.scratch import write_parquet

# Disable partition coalescing and automatic broadcast joins so small tables behave like large ones.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def configured(spark, settings):
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text. After ``df`` is collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_task_shuffle_rows(spark, job_group):
    """Return the maximum number of shuffle records written by any task in the job group."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    max_records = 0
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = context.statusStore().taskList(stage_id, 0, 1_000)
            for index in range(tasks.size()):
                write_metrics = (
                    tasks.apply(index).taskMetrics().get().shuffleWriteMetrics()
                )
                max_records = max(max_records, write_metrics.recordsWritten())
    return max_records


class CapturedWrite(NamedTuple):
    """The output directory, columns, physical plan and per-file row counts of a table write."""

    folder: Path
    columns: list[str]
    plan: str
    sizes: list[int]


@contextmanager
def recorded_writes():
    """Yield a list that collects a ``CapturedWrite`` for each table written inside the block."""
    writes = []

    def write_and_capture(df, path, *args):
        write_parquet(df, path, *args)
        output_dir = Path(urlparse(path).path)
        row_counts = [
            pq.read_metadata(file).num_rows for file in output_dir.rglob("*.parquet")
        ]
        writes.append(
            CapturedWrite(output_dir, df.columns, get_physical_plan(df), row_counts)
        )

    with pytest.MonkeyPatch.context() as patch:
        for module in ("rollbook.sources.scratch", "rollbook.store.tables"):
            patch.setattr(f"{module}.write_parquet", write_and_capture)
        yield writes
