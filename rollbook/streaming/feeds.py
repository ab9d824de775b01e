"""Helpers for processing a feed in micro-batches.

Stream state is kept in the store's tables and committed atomically with the output. Each step is
idempotent: it skips rows that it has already applied, so micro-batch replays after a restart and
duplicate rows arriving at any later time are safe. No rule depends on event time, so there are no
watermarks and late data is never dropped.

A load's files may arrive over many triggers. Streams that apply their rules per load therefore
buffer its rows until it is complete: when a later load starts, or the caller marks it complete.
"""

from collections.abc import Callable
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import union_all
from rollbook.sources.inputs import list_load_numbers
from rollbook.sources.scratch import scratch_scope
from rollbook.store import Change, Store


def run_stream(
    store: Store,
    job: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None,
) -> None:
    """Call ``process_batch`` on each micro-batch, resuming from the job's checkpoint in the store."""

    def on_batch(batch_df: DataFrame, _: int) -> None:
        store.refresh()
        with scratch_scope(store.spark):
            process_batch(batch_df)

    checkpoint_dir = f"{store.dir}/checkpoints/{job}/{store.manifest.epoch}"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer.trigger(**trigger).start().awaitTermination()
    store.refresh()


def stream_complete_loads(
    store: Store,
    job: str,
    stream_df: DataFrame,
    process_loads: Callable[[Change, DataFrame], None],
    every: str | None,
    complete_through: int | None,
) -> None:
    """Pass complete loads to ``process_loads``, and buffer the latest load in ``<job>_waiting``.

    ``complete_through`` is the last load whose files have all arrived. A dry run without ``every``
    cannot be resumed, so by default it treats every load as complete.
    """
    buffer_table = f"{job}_waiting"
    if complete_through is None:
        complete_through = inf if store.is_dry_run and not every else -inf

    def process_or_buffer(*batch_dfs: DataFrame) -> None:
        buffered_dfs = [store.table(buffer_table)] if store.holds(buffer_table) else []
        pending_df = union_all([*batch_dfs, *buffered_dfs])
        loads = list_load_numbers(pending_df)
        complete_loads = [
            load_no
            for load_no in loads
            if load_no < loads[-1] or load_no <= complete_through
        ]
        if complete_loads:
            with store.change(job) as change:
                change.forget(buffer_table)
                if complete_loads != loads:
                    change.append(
                        buffer_table,
                        pending_df.filter(F.col("load_no") > complete_loads[-1]),
                    )
                process_loads(
                    change, pending_df.filter(F.col("load_no") <= complete_loads[-1])
                )
        elif loads and batch_dfs:
            with store.change(job) as change:
                change.append(buffer_table, *batch_dfs)

    run_stream(store, job, stream_df, process_or_buffer, None)
    if store.holds(buffer_table):
        with scratch_scope(store.spark):
            process_or_buffer()
    if every:
        run_stream(store, job, stream_df, process_or_buffer, every)
