"""Resample sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, entropy balancing picks those
closest to one copy of every document. The rates have the form ``exp(multiplier * size ** tilt)``,
capped at the maximum number of copies. Newton's method solves the convex dual for the multipliers,
with Spark aggregating the gradient and curvature at each step. The rates are then rounded to
integer copy counts.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.llm.words import WORD
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Per-source statistics are collected to the driver and broadcast, so limit the number of sources.
MAX_SOURCES = 1_000_000

_ROUNDING_BLOCK = 2_048
_TOLERANCE = 1e-5


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_copies: int = 3,
    tilt: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``budget`` times the total word count is allocated across sources by weight; see
    ``compute_source_targets``. ``weights`` is a mapping, or a function that builds one from the
    source names (sorted by code point, null last). Omitted sources have weight 0. A ``tilt`` of 0
    preserves each source's length distribution, while 1 changes the fewest documents by adjusting
    the longest ones most.

    Also adds ``size`` in words, ``source_size``, ``target`` and the unrounded ``rate``. Null is
    treated as a separate source. Null texts and texts without words have size 0 and get no copies.
    Rows with the same id, source and text get the same copy count, and ids may be null. The result
    is deterministic for a given input and ``seed``, regardless of row order or partitioning.
    """
    if max_copies < 1 or budget < 0 or not 0 <= tilt <= 1:
        raise ValueError(
            "max_copies must be positive, budget not negative and tilt from 0 to 1"
        )
    spark = docs.sparkSession
    text = F.col(text_col)
    source = F.col(source_col).cast("string")
    join_keys = {
        "doc_id": F.col(id_col).cast("long"),
        "source": source,
        "version": F.xxhash64(text),
    }
    size = (
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )

    def build_sampling_plan() -> DataFrame:
        key_cols = [key.alias(name) for name, key in join_keys.items()]
        units_df = materialize(
            docs.groupBy(*key_cols, size).agg(F.count("*").alias("rows"))
        )
        source_stats = _collect_source_stats(units_df, tilt)
        source_names = source_stats["source"].to_pylist()
        source_weights = weights(source_names) if callable(weights) else weights
        sizes = source_stats["source_size"].to_numpy()
        targets = compute_source_targets(
            sizes,
            np.array([source_weights.get(name, 0) for name in source_names], float),
            budget,
            max_copies,
        )
        source_stats = source_stats.append_column("target", pa.array(targets))
        multipliers = _solve_dual(units_df, source_stats, max_copies, tilt)
        multipliers_df = spark.createDataFrame(
            source_stats.append_column("multiplier", pa.array(multipliers))
        )
        enriched_df = lookup(
            units_df, F.broadcast(multipliers_df), ["source"], "inner", nulls_match=True
        )
        return _with_copies(
            enriched_df.withColumn("rate", _sampling_rate(max_copies, tilt)), seed
        )

    added_cols = ["size", "source_size", "target", "rate", "copies"]
    joined_df = frames.pack_and_join(
        docs, join_keys, frames.run_with_scratch_cleanup(spark, build_sampling_plan)
    )
    return frames.unpack_row(joined_df, {name: F.col(name) for name in added_cols})


def expand_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return mixed_df.filter("copies > 0").withColumn("copy", copy_index)


def compute_source_targets(
    sizes: np.ndarray, weights: np.ndarray, budget: float, max_copies: int
) -> np.ndarray:
    """Allocate words by weight, cap each source at ``max_copies`` and redistribute the excess."""
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    limits = np.where(weights > 0, max_copies * sizes, 0).astype(float)
    is_capped = limits == 0
    while not is_capped.all():
        shares = (
            (budget * sizes.sum() - limits[is_capped].sum())
            * weights
            / weights[~is_capped].sum()
        )
        exceeds_limit = ~is_capped & (shares > limits)
        if not exceeds_limit.any():
            return np.where(is_capped, limits, shares)
        is_capped |= exceeds_limit
    return limits


def _sampling_rate(max_copies: int, tilt: float) -> Column:
    capped_rate = F.least(
        F.exp(F.col("multiplier") * F.pow("size", tilt)), F.lit(float(max_copies))
    )
    return F.when(F.col("size") > 0, capped_rate).otherwise(0.0)


def _deterministic_sum(value: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 9)")).cast("double")


def _collect_source_stats(units_df: DataFrame, tilt: float) -> pa.Table:
    """Collect one row per source, indexed in code point order, with the range of ``size ** tilt``."""
    words = F.col("size") * F.col("rows")
    tilted_size = F.pow(F.greatest("size", F.lit(1)), tilt)
    stats_df = units_df.groupBy("source").agg(
        F.count("*").alias("units"),
        F.sum(words).alias("source_size"),
        F.min(tilted_size).alias("least_lever"),
        F.max(tilted_size).alias("greatest_lever"),
        ((_deterministic_sum(words * tilted_size) + 1) / (F.sum(words) + 1)).alias(
            "mean_lever"
        ),
    )
    source_stats = stats_df.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return source_stats.append_column("number", pa.array(np.arange(len(source_stats))))


def _solve_dual(
    units_df: DataFrame, source_stats: pa.Table, max_copies: int, tilt: float
) -> np.ndarray:
    """Solve for each source's multiplier, bisecting when a Newton step leaves its bracket."""
    spark = units_df.sparkSession
    source_index_df = F.broadcast(
        spark.createDataFrame(source_stats.select(["source", "number"]))
    )
    histogram_df = materialize(
        lookup(units_df, source_index_df, ["source"], "inner", nulls_match=True)
        .groupBy("number", "size")
        .agg(F.sum(F.col("size") * F.col("rows")).alias("words"))
    )
    sizes = source_stats["source_size"].to_numpy()
    targets = source_stats["target"].to_numpy()
    unsolved = (targets > 0) & (targets < max_copies * sizes)
    log_ratio = np.log(np.where(unsolved, targets / np.maximum(sizes, 1), 1))
    low, high = np.sort(
        [
            log_ratio / source_stats[bound]
            for bound in ("least_lever", "greatest_lever")
        ],
        0,
    )
    boundary_values = np.where(targets > 0, np.inf, -np.inf)
    multipliers = np.where(
        unsolved, log_ratio / source_stats["mean_lever"], boundary_values
    )
    active = np.flatnonzero(unsolved)
    while len(active):
        current = multipliers[active]
        expected_words, curvature = _moments(
            histogram_df, active, current, max_copies, tilt
        )
        gradient = expected_words - targets[active]
        low[active] = np.where(gradient < 0, current, low[active])
        high[active] = np.where(gradient > 0, current, high[active])
        newton = current - gradient / np.maximum(curvature, 1e-9)
        in_bracket = (low[active] < newton) & (newton < high[active])
        proposed = np.where(in_bracket, newton, (low[active] + high[active]) / 2)
        unconverged = (abs(gradient) > _TOLERANCE * (targets[active] + 1)) & (
            proposed != current
        )
        active = active[unconverged]
        multipliers[active] = proposed[unconverged]
    return multipliers


def _moments(
    histogram_df: DataFrame,
    source_indices: np.ndarray,
    multipliers: np.ndarray,
    max_copies: int,
    tilt: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's expected word count and its derivative with respect to the multiplier."""
    multipliers_df = histogram_df.sparkSession.createDataFrame(
        pa.table({"number": source_indices, "multiplier": multipliers})
    )
    rate = _sampling_rate(max_copies, tilt)
    slope = F.when(rate < max_copies, rate * F.pow("size", tilt)).otherwise(0.0)
    sums = (
        histogram_df.join(F.broadcast(multipliers_df), "number")
        .groupBy("number")
        .agg(
            _deterministic_sum(F.col("words") * rate).alias("taken"),
            _deterministic_sum(F.col("words") * slope).alias("curvature"),
        )
        .toArrow()
        .sort_by("number")
    )
    return sums["taken"].to_numpy(), sums["curvature"].to_numpy()


def _with_copies(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round rates to ``copies`` in blocks of bounded size, to spread large sources across tasks."""
    frames.configure_python_workers(rates_df.sparkSession)
    hash_cols = ["doc_id", "version", F.lit(seed)]
    block = F.pmod(F.hash(*hash_cols), F.ceil(F.col("units") / _ROUNDING_BLOCK))
    projected_df = rates_df.select(
        "doc_id", "source", "version", "size", "source_size", "target", "rate"
    )
    output_cols = projected_df.columns

    def round_block(units: pa.Table) -> pa.Table:
        units = units.sort_by([("words", "descending"), ("draw", "ascending")])
        copies = round_rates(
            *(units[name].to_numpy() for name in ("rate", "words", "draw"))
        )
        return units.select(output_cols).append_column("copies", pa.array(copies))

    return (
        rates_df.select(
            *output_cols,
            block.alias("block"),
            (F.col("size") * F.col("rows")).alias("words"),
            (F.xxhash64(*hash_cols) / 2.0**64 + 0.5).alias("draw"),
        )
        .groupBy("source", "block")
        .applyInArrow(round_block, projected_df.schema.add("copies", "long"))
    )


def round_rates(rates: np.ndarray, words: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round each rate using its uniform draw, preserving the total word count.

    Documents must be sorted longest first. Each probability of rounding up is scaled by the
    remaining word deficit, so shorter documents offset the rounding error of longer ones.
    """
    copies = np.floor(rates).astype(np.int64)
    fractions = rates - copies
    fractional_indices = np.flatnonzero(fractions > 0)
    deficit = expected = float(fractions @ words)
    available = int(words[fractional_indices].sum())
    for index in fractional_indices.tolist():
        size = int(words[index])
        fraction = float(fractions[index])
        available -= size
        if size > deficit:
            round_up = size - deficit < deficit - available
        else:
            round_up = (
                deficit > available or draws[index] * expected < fraction * deficit
            )
        expected -= fraction * size
        deficit -= round_up * size
        copies[index] += round_up
    return copies
