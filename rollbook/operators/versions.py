"""SCD Type 2 history: each insert or update opens a version, and the row's next change closes it.

A *timeline* has one row per change: the key, ``change_id``, ``valid_from``, ``is_delete`` and any
value columns. Changes to a key are ordered by ``valid_from``, then ``change_id``. Deletes are kept
as tombstones, since one may have to close a late-arriving change.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import first_matching_label
from rollbook.functions.times import timestamp_literal
from rollbook.operators.joins import lookup, union_all
from rollbook.operators.ordering import with_next_row

TIME_ORDER = ["valid_from", "change_id"]


def with_valid_to(timeline: DataFrame, key: str) -> DataFrame:
    """Add ``valid_to``: the time of the key's next change, or null if there is none."""
    with_next = with_next_row(timeline, [key], TIME_ORDER)
    return with_next.withColumn("valid_to", F.col("next.valid_from")).drop("next")


def merge_versions(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the timeline rows to upsert when merging ``incoming`` into ``existing``.

    ``effect`` is 'added' for a new row, 'closed' for a previously open row, or 'shortened' when a
    late-arriving change moves ``valid_to`` earlier. Changes that are already stored are ignored.
    Only existing rows that are open, or end at or after the key's earliest incoming change, are
    re-sorted.
    """
    earliest_changes = incoming.groupBy(key).agg(F.min("valid_from").alias("_since"))
    affected = (
        lookup(existing, earliest_changes, [key], "inner")
        .filter(F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("_since")))
        .withColumnRenamed("valid_to", "_stored_to")
    )
    added = incoming.join(affected.select("change_id"), "change_id", "anti")
    merged = with_valid_to(union_all([affected, added]), key)
    effect = first_matching_label(
        {
            "added": F.col("_since").isNull(),
            "closed": F.col("_stored_to").isNull() & F.col("valid_to").isNotNull(),
            "shortened": F.col("valid_to") < F.col("_stored_to"),
        }
    )
    return (
        merged.withColumn("effect", effect)
        .dropna(subset="effect")
        .drop("_since", "_stored_to")
    )


def state_as_of(current: DataFrame, history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at a point in time: ``valid_from <= as_of < valid_to``."""
    is_valid = (F.col("valid_from") <= timestamp_literal(as_of)) & (
        timestamp_literal(as_of) < F.col("valid_to")
    )
    return current.unionByName(history).filter(is_valid)
