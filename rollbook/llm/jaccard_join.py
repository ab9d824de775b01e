"""Exact Jaccard similarity self-join of documents on their word shingle sets.

1. A prefilter excludes documents that provably have too many unique shingles to match any other.
2. Identical sets are deduplicated. Shingles are sorted by ascending document frequency, so any two
   matching sets share a shingle in their short prefixes (prefix filtering).
3. Each prefix shingle's posting list is assigned to one cell, chosen to co-locate the lists of
   related sets. A set is shuffled once to each of its cells.
4. Oversized cells are split into blocks, and each tile (a pair of blocks) is joined independently
   using set-relation skipping (see ``set_relations``).

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rollbook.llm import frames
from rollbook.llm.components import connected_components
from rollbook.llm.set_relations import Tile
from rollbook.llm.words import shingle_set
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

# The prefilter samples this multiple of the largest unique-shingle fraction a matching set can have.
_PREFILTER_MARGIN = Fraction(8, 5)

# Minimum weight of a set, in shingles, when sizing blocks. This bounds the number of sets per block.
_MIN_SET_WEIGHT = 1_000


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Two documents match when the Jaccard similarity of their sets of ``shingle``-word shingles is at
    least ``threshold``. ``block_shingles`` bounds per-task memory and does not affect the result.
    """

    shingle: int = 5
    threshold: float = 0.8
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.shingle < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)


def near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the minimum
    id in the component. ASCII letters are lowercased, and a text shorter than one shingle counts as
    a single shingle. Null texts and texts without words match nothing; long texts are never
    truncated. Rows with the same id share a component, and rows with a null id have none.

    In an oversized cell, sets that match the pivot (the most representative set) are connected
    through it and are not compared with each other. This avoids quadratic cost on very large
    clusters of near-duplicates.
    """

    def compute_groups() -> DataFrame:
        shingled_df = _prefilter_sets(
            frames.select_utf8_text(docs, id_col, text_col), settings
        )
        sets_df = _deduplicate_sets(shingled_df)
        members_df = _with_pivots(_assign_cells(sets_df, settings), settings)
        forests_df = _join_tiles(
            members_df, settings, _spanning_forest, "doc_id long, other_id long"
        )
        membership_df = _with_set_ids(shingled_df.filter("digest IS NOT NULL"), sets_df)
        edges_df = forests_df.union(members_df["doc_id", "pivot_id"]).union(
            membership_df["doc_id", "set_id"]
        )
        return lookup(shingled_df, connected_components(edges_df), ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )

    return frames.run_with_scratch_cleanup(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows with each group's minimum id and rows with a null id, preserving all columns."""
    groups_df = near_duplicate_groups(docs, settings, id_col=id_col, text_col=text_col)
    duplicates_df = groups_df.filter("component_id < doc_id").select(
        "doc_id", "component_id"
    )
    joined_df = frames.pack_and_join(
        docs, {"doc_id": F.col(id_col).cast("long")}, duplicates_df.distinct()
    )
    return frames.unpack_row(joined_df.filter("component_id IS NULL"), {})


def jaccard_links(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each row's set membership.

    A set is identified by the minimum id of its documents. Pairs have ``set_id`` < ``other_id``,
    ``overlap`` and ``jaccard``; membership rows have ``doc_id``, ``n_shingles`` and ``set_id``.
    Edge cases are handled as in ``near_duplicate_groups``, which is preferred for large clusters.
    """
    shingled_df = _prefilter_sets(
        frames.select_utf8_text(docs, id_col, text_col), settings
    )
    sets_df = _deduplicate_sets(shingled_df)
    members_df = _assign_cells(sets_df, settings).withColumn(
        "pivot_id", F.lit(None).cast("long")
    )
    schema = "set_id long, other_id long, overlap long, jaccard double"
    links_df = _join_tiles(members_df, settings, _all_links, schema).filter(
        "set_id < other_id"
    )
    return links_df.distinct(), _with_set_ids(shingled_df, sets_df)


def _min_overlap(size: Column, ratio: Fraction) -> Column:
    """Return the minimum number of shingles a set must share with another to match it."""
    return (
        F.call_function("div", size * ratio.numerator - 1, F.lit(ratio.denominator)) + 1
    )


def _prefilter_sets(corpus_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each row's set size, plus its digest and shingles unless the set cannot match.

    Document frequencies are counted within one hash range. Shingles in that range with a frequency
    of 1 give a lower bound on a document's unique shingles, so there are no false negatives.
    """
    shingle_length = settings.shingle
    ratio = settings.ratio
    max_hash = (
        int(min(1, _PREFILTER_MARGIN * (1 - ratio) + Fraction(1, 100)) * (2**64 - 1))
        - 2**63
    )

    def sample_shingles(doc_id: int, text: bytes) -> Iterator[tuple]:
        shingles = shingle_set(text, shingle_length)
        yield doc_id, shingles[shingles <= max_hash]

    def build_set_row(
        doc_id: int | None, text: bytes, n_unique: int | None
    ) -> Iterator[tuple]:
        shingles = shingle_set(text, shingle_length)
        size = len(shingles)
        if doc_id is None or not size or size - (n_unique or 0) < ratio * size:
            yield doc_id, size, None, None
        else:
            yield doc_id, size, xxh3_128_digest(shingles), shingles

    raw_counts_df = (
        frames.flat_map_rows(
            corpus_df, sample_shingles, "doc_id long, shingles array<long>"
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
    duplicate_ids_df = corpus_df.groupBy("doc_id").count().filter("count > 1")
    unique_counts_df = materialize(
        lookup(raw_counts_df, duplicate_ids_df, ["doc_id"], "anti")
    )
    schema = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    joined_df = lookup(
        corpus_df, frames.hint_shuffle_hash(unique_counts_df), ["doc_id"]
    )
    return materialize(frames.flat_map_rows(joined_df, build_set_row, schema))


def _deduplicate_sets(shingled_df: DataFrame) -> DataFrame:
    return materialize(
        shingled_df.filter("digest IS NOT NULL")
        .groupBy("digest", F.col("n_shingles").alias("size"))
        .agg(F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"))
        .withColumn("set_no", F.monotonically_increasing_id())
    )


def _with_set_ids(shingled_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    joined_df = lookup(
        shingled_df,
        sets_df.select("digest", F.col("doc_id").alias("set_id")),
        ["digest"],
    )
    return joined_df.select(
        "doc_id", "n_shingles", F.coalesce("set_id", "doc_id").alias("set_id")
    )


def _order_shingles_by_frequency(sets_df: DataFrame, ratio: Fraction) -> DataFrame:
    """Sort each set's shared shingles rarest first, dropping sets that share too few to match.

    ``prefix`` is the number of shared shingles in the prefix, ``label`` is the minimum id of any
    set containing one of them, and ``typical`` is the mean document frequency.
    """
    postings_df = sets_df.select(
        "set_no", "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles_df = (
        postings_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("first_holder"))
        .filter("holders > 1")
    )
    entry = F.struct("holders", "shingle", "first_holder")
    return materialize(
        lookup(postings_df, shared_shingles_df, ["shingle"], "inner")
        .repartition("set_no")
        .groupBy("set_no", "doc_id", "size")
        .agg(F.collect_list(entry).alias("entries"), F.sum("holders").alias("holders"))
        .withColumn(
            "prefix", F.size("entries") - _min_overlap(F.col("size"), ratio) + 1
        )
        .filter("prefix > 0")
        .withColumn("entries", F.sort_array("entries"))
        .select(
            "set_no",
            "doc_id",
            "size",
            "prefix",
            F.col("entries.shingle").alias("shingles"),
            F.array_min(F.slice("entries.first_holder", 1, "prefix")).alias("label"),
            (F.col("holders") / F.col("size")).alias("typical"),
        )
    )


def _assign_cells(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per set and cell that owns the posting list of one of its prefix shingles."""
    ordered_df = _order_shingles_by_frequency(sets_df, settings.ratio)
    postings_df = ordered_df.select(
        "set_no", "label", F.explode(F.slice("shingles", 1, "prefix")).alias("shingle")
    )
    shingle_cells_df = (
        postings_df.groupBy("shingle")
        .agg(F.min("label").alias("cell"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    cells_df = (
        lookup(postings_df, shingle_cells_df, ["shingle"], "inner")
        .select("set_no", "cell")
        .distinct()
    )
    return materialize(
        lookup(cells_df, ordered_df.drop("prefix", "label"), ["set_no"], "inner")
    )


def _set_weight() -> Column:
    return F.greatest("size", F.lit(_MIN_SET_WEIGHT))


def _with_pivots(members_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add ``pivot_id`` to members of an oversized cell that match its most representative set."""
    numerator, denominator = settings.ratio.as_integer_ratio()
    oversized_cells_df = (
        members_df.groupBy("cell")
        .agg(
            F.sum(_set_weight()).alias("weight"),
            F.max(F.struct("typical", "set_no")).alias("best"),
        )
        .filter(F.col("weight") > settings.block_shingles)
        .select("cell", "best.set_no")
    )
    pivots_df = materialize(
        lookup(
            members_df, materialize(oversized_cells_df), ["cell", "set_no"], "semi"
        ).select("cell", F.struct("doc_id", "size", "shingles").alias("pivot"))
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles")).cast("long")
    is_match = (
        overlap * (numerator + denominator)
        >= (F.col("size") + F.col("pivot.size")) * numerator
    )
    joined_df = lookup(members_df, pivots_df, ["cell"])
    return materialize(
        joined_df.withColumn("pivot_id", F.when(is_match, F.col("pivot.doc_id"))).drop(
            "pivot"
        )
    )


def _replicate_to_tiles(members_df: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate members so every pair in a cell shares a tile, unless both match the pivot."""
    is_unmatched = F.col("pivot_id").isNull()

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, _set_weight()).otherwise(0)) / block_shingles
        )

    counts_df = members_df.groupBy("cell").agg(
        count_blocks(is_unmatched).alias("loose"),
        count_blocks(~is_unmatched).alias("tied"),
    )
    set_hash = F.xxhash64("set_no")
    n_blocks = F.col("loose") + F.col("tied")
    block = F.when(is_unmatched, F.pmod(set_hash, "loose")).otherwise(
        F.col("loose") + F.pmod(set_hash, "tied")
    )
    n_partners = F.when(is_unmatched, n_blocks).otherwise(F.col("loose"))
    return (
        lookup(members_df, counts_df.filter("loose > 0"), ["cell"], "inner")
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter((F.col("partner") != F.col("block")) | (n_blocks == 1))
        .withColumn(
            "tile",
            F.least("block", "partner") * n_blocks + F.greatest("block", "partner"),
        )
        .select("cell", "tile", "doc_id", "size", "shingles")
    )


def _join_tiles(
    members_df: DataFrame,
    settings: JoinSettings,
    emit_columns: Callable[[Tile, np.ndarray, np.ndarray], Iterator[list[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Self-join each tile and return the columns yielded by ``emit_columns(tile, ids, sizes)``."""
    ratio = settings.ratio
    arrow_schema = frames.ddl_to_arrow_schema(schema)

    def join_tile(sets: pa.Table) -> pa.Table:
        sets = sets.sort_by("size")
        sizes = sets["size"].to_numpy()
        tile = Tile(sizes, sets["shingles"].to_numpy(), ratio)
        batches = emit_columns(tile, sets["doc_id"].to_numpy(), sizes)
        return pa.Table.from_batches(
            [pa.record_batch(b, schema=arrow_schema) for b in batches], arrow_schema
        )

    tiles_df = _replicate_to_tiles(members_df, settings.block_shingles)
    return tiles_df.groupBy("cell", "tile").applyInArrow(join_tile, schema)


def _all_links(
    tile: Tile, ids: np.ndarray, sizes: np.ndarray
) -> Iterator[list[np.ndarray]]:
    for index, neighbors, overlaps in tile.answers():
        endpoints = ids[index], ids[neighbors]
        union_sizes = sizes[index] + sizes[neighbors] - overlaps
        yield [
            np.minimum(*endpoints),
            np.maximum(*endpoints),
            overlaps,
            overlaps / union_sizes,
        ]


def _spanning_forest(
    tile: Tile, ids: np.ndarray, _: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield at most one edge per set while preserving the tile's connected components."""
    labels = ids.copy()
    for index, neighbors, _ in tile.answers():
        if (labels[neighbors] != labels[index]).any():
            labels_to_merge = np.append(labels[neighbors], labels[index])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    yield [ids[labels != ids], labels[labels != ids]]
