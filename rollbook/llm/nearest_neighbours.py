"""Approximate nearest neighbour search by cosine similarity, using multiprobe p-stable LSH.

For unit vectors, maximising cosine similarity is equivalent to minimising Euclidean distance, the
metric ``multiprobe`` hashes on. Each vector is indexed in one bucket per hash table, and each query
is routed to the buckets it probes. Candidates in a shared bucket are ranked by exact cosine
similarity, and the top results are merged across tables. Buckets are hash-partitioned into cells,
so a vector is shuffled to a cell only once, along with its list of buckets in that cell. The
vectors and queries of a skewed cell are split into blocks of bounded size.

Vectors that are null, all zero, or contain a null or non-finite component are dropped, as are rows
with a null id. Shorter vectors are zero-padded. Ties are broken by the smaller id, and rows that
share an id are treated as a single neighbour or query, keeping the highest score.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from itertools import batched, permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.llm.multiprobe import HashTables
from rollbook.operators.joins import lookup, union_all
from rollbook.sources.scratch import materialize

_SCORED_SCHEMA = "query_id long, vec_id long, score double"

_BLOCK_ROWS = 4_096
_MIN_BLOCK_ROWS = 64
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 8_192
_BROADCAST_CELLS = 250_000
_TABLES_PER_PASS = 2
_DUPLICATE_SALTS = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Upper bound on the rounding error between a matrix product and the exact score.
_SCORE_TOLERANCE = 1e-9

# Tuning grid: projections per table, and bucket widths as multiples of the neighbour distance.
_CANDIDATE_HASH_COUNTS = range(2, 25, 2)
_CANDIDATE_WIDTHS = (1.5, 2.5, 4.0)
_MAX_PROBES = 128

# Probing one extra bucket costs about as much as scoring this many candidates.
_PROBE_COST = 20


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    *,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine
    similarity of the original vectors in double precision. Self-matches are excluded. Use
    ``fit_tables`` to tune ``tables`` for a target recall.
    """
    spark = vectors.sparkSession
    frames.configure_python_workers(spark)

    def search() -> DataFrame:
        corpus_df = materialize(
            _cap_duplicate_vectors(
                _filter_valid_vectors(vectors, id_col, vector_col), k
            )
        )
        query_df = materialize(_filter_valid_vectors(queries, id_col, vector_col))
        count = corpus_df.count()
        top_k_df = spark.createDataFrame(
            frames.ddl_to_arrow_schema(_SCORED_SCHEMA).empty_table()
        )
        # Batch the tables to bound the shuffle. Each pass raises the score threshold for the next.
        for table_ids in batched(range(tables.tables), _TABLES_PER_PASS):
            thresholds_df = top_k_df.groupBy(F.col("query_id").alias("id")).agg(
                F.when(F.count("*") >= k, F.min("score")).alias("bar")
            )
            scored_df = _search_tables(
                corpus_df,
                lookup(query_df, thresholds_df, ["id"]),
                tables,
                table_ids,
                count,
                k,
            )
            top_k_df = materialize(
                _rank_top_k(top_k_df.union(scored_df), k).drop("rank")
            )
        return _rank_top_k(
            top_k_df.union(
                _brute_force_fallback(corpus_df, query_df, top_k_df, tables, count, k)
            ),
            k,
        )

    return frames.run_with_scratch_cleanup(spark, search)


def fit_tables(
    vectors: DataFrame,
    *,
    k: int = 5,
    recall: float = 0.97,
    tables: int = 8,
    sample_rows: int = 400,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[HashTables, float]:
    """Return the lowest-cost hash tables that reach ``recall``, and their measured recall.

    Recall is measured against a brute-force search of all rows, using up to ``sample_rows``
    distinct vectors as queries. Only the sample and its ``k`` true neighbours per query are
    collected to the driver.
    """
    frames.configure_python_workers(vectors.sparkSession)
    corpus_df = _filter_valid_vectors(vectors, id_col, vector_col)
    count, dimensions = corpus_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    single_bucket = HashTables(dimensions or 1, 1, 1, float("inf"), 1, seed)
    distinct_df = corpus_df.groupBy("vector").agg(F.min("id").alias("id"))
    sample_df = distinct_df.orderBy(F.xxhash64("vector", F.lit(seed))).limit(
        sample_rows
    )
    sample = sample_df.toArrow().sort_by("id")
    pairs = _exact_neighbours(corpus_df, sample, single_bucket.dimensions, k)
    if not len(pairs):
        return single_bucket, 1.0
    queries = _to_unit_vectors(sample["vector"], dimensions)
    query_idx = pairs["query_id"].to_numpy()
    ground_truth = _to_unit_vectors(pairs["vector"], dimensions)
    radius = max(
        1e-3,
        float(
            np.quantile(np.linalg.norm(queries[query_idx] - ground_truth, axis=1), 0.9)
        ),
    )
    options = [(float(tables * count), single_bucket, 1.0)]
    for width in _CANDIDATE_WIDTHS:
        for num_hashes in _CANDIDATE_HASH_COUNTS:
            max_probe_tables = HashTables(
                dimensions, tables, num_hashes, width * radius, _MAX_PROBES, seed
            )
            option = _tune_probe_count(
                max_probe_tables, queries, query_idx, ground_truth, recall, count
            )
            if option is None:
                break
            options.append(option)
    return min(options, key=lambda option: option[0])[1:]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    renamed_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return renamed_df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _cap_duplicate_vectors(df: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector. Duplicates tie, so no others can be top-k."""
    vector_hashes = [F.xxhash64("vector"), F.hash("vector")]
    for partition_keys in (
        [*vector_hashes, F.pmod(F.xxhash64("id"), F.lit(_DUPLICATE_SALTS))],
        vector_hashes,
    ):
        id_rank = F.dense_rank().over(Window.partitionBy(*partition_keys).orderBy("id"))
        df = (
            df.withColumn("place", id_rank)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )
    return df


def _rank_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scored_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Return zero-padded float64 rows, each scaled by a power of two so squares cannot overflow."""
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.asarray(
        pc.list_flatten(vectors)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, dimensions)
    return matrix[:, :dimensions] / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_k_pairs(
    corpus: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
    dimensions: int,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query indices, corpus indices and exact scores of the top pairs in each group.

    Each group is a ``(corpus indices, query indices)`` tuple to compare. A pair is kept if it is in
    the query's top ``k`` for that group and meets the query's score threshold (column ``bar``).
    """
    corpus_matrix, query_matrix = (
        _to_scaled_matrix(side["vector"], dimensions) for side in (corpus, queries)
    )
    corpus_norms, query_norms = (
        np.linalg.norm(side, axis=1) for side in (corpus_matrix, query_matrix)
    )
    shared_dims = min(corpus_matrix.shape[1], query_matrix.shape[1])
    corpus_matrix, query_matrix = (
        corpus_matrix[:, :shared_dims],
        query_matrix[:, :shared_dims],
    )
    corpus_ids = np.asarray(corpus["id"])
    query_ids = np.asarray(queries["id"])
    thresholds = np.asarray(queries["bar"].fill_null(-2.0))
    for corpus_idx, query_idx in groups:
        candidates = (corpus_matrix[corpus_idx] / corpus_norms[corpus_idx, None]).T
        limit = k + len(corpus_idx) - len(np.unique(corpus_ids[corpus_idx]))
        for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
            batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
            cosines = (
                query_matrix[batch_idx] / query_norms[batch_idx, None] @ candidates
            )
            cosines[query_ids[batch_idx, None] == corpus_ids[corpus_idx]] = -np.inf
            cutoffs = thresholds[batch_idx]
            if len(corpus_idx) > limit:
                cutoffs = np.maximum(
                    cutoffs, np.partition(cosines, -limit, axis=1)[:, -limit]
                )
            left, right = np.nonzero(cosines >= cutoffs[:, None] - _SCORE_TOLERANCE)
            left, right = batch_idx[left], corpus_idx[right]
            norms = query_norms[left] * corpus_norms[right]
            scores = _dot_products(query_matrix, left, corpus_matrix, right) / norms
            order = np.lexsort((corpus_ids[right], -scores, left))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(left[order], left[order])
                < limit
            ]
            yield left[top_idx], right[top_idx], scores[top_idx]


def _dot_products(
    left_matrix: np.ndarray,
    left_idx: np.ndarray,
    right_matrix: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute dot products of row pairs, summing in a fixed order so equal vectors tie exactly."""
    products = np.empty(len(left_idx))
    for start in range(0, len(left_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (
            left_matrix[left_idx[batch]] * right_matrix[right_idx[batch]]
        ).sum(axis=1)
    return products


def _indices_by_bucket(table: pa.Table) -> dict[int, np.ndarray]:
    buckets = np.asarray(pc.list_flatten(table["buckets"]))
    row_idx = np.repeat(
        np.arange(len(table)), np.asarray(pc.list_value_length(table["buckets"]))
    )
    order = np.argsort(buckets)
    unique_buckets, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(unique_buckets.tolist(), np.split(row_idx[order], starts[1:])))


def _cell_count(df: DataFrame, count: int) -> int:
    """Return enough cells for ``count`` indexed rows to average at most half a block per cell."""
    return max(
        4 * frames.get_shuffle_partitions(df.sparkSession), 2 * count // _BLOCK_ROWS
    )


def _group_buckets_by_cell(keys: np.ndarray, num_cells: int) -> pa.Array:
    """Group each row's bucket keys by cell, as a list of ``(cell, buckets)`` structs."""
    cell_ids = ((keys.astype(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).astype(
        np.int64
    ) % num_cells
    order = np.argsort(cell_ids, axis=1)
    cell_ids, keys = (
        np.take_along_axis(values, order, axis=1) for values in (cell_ids, keys)
    )
    is_cell_start = np.diff(cell_ids, axis=1, prepend=-1) != 0
    buckets = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_cell_start), keys.size), keys.ravel()
    )
    assignments = pa.StructArray.from_arrays(
        [cell_ids[is_cell_start], buckets], ["cell", "buckets"]
    )
    return pa.ListArray.from_arrays(
        np.append(0, is_cell_start.sum(axis=1).cumsum()), assignments
    )


def _split_skewed_cells(
    filed: DataFrame, visits: DataFrame, block_rows: int
) -> list[DataFrame]:
    """Salt both sides of each skewed cell into blocks, and give each block pair its own cell."""
    sides = {"row_block": filed, "query_block": visits}
    tagged_df = union_all(
        side.select("cell", F.lit(1).alias(name)) for name, side in sides.items()
    )
    block_counts = [F.ceil(F.count(name) / block_rows).alias(name) for name in sides]
    skewed_df = materialize(
        tagged_df.groupBy("cell").agg(*block_counts).filter(F.greatest(*sides) > 1)
    )
    if skewed_df.count() <= _BROADCAST_CELLS:
        skewed_df = F.broadcast(skewed_df)

    def salt_and_replicate(salt_col: str, replica_col: str) -> DataFrame:
        return (
            lookup(sides[salt_col], skewed_df, ["cell"])
            .fillna(1, list(sides))
            .filter(F.col(replica_col) > 0)
            .withColumn(salt_col, F.pmod(F.xxhash64("id"), salt_col))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .withColumn("cell", F.xxhash64("cell", *sides))
            .drop(*sides)
        )

    return [salt_and_replicate(*block_cols) for block_cols in permutations(sides)]


def _score_buckets(
    filed: DataFrame, visits: DataFrame, dimensions: int, count: int, k: int
) -> DataFrame:
    """Score the indexed vectors (``filed``) against queries (``visits``) that share a bucket.

    The Python worker receives roughly one block at a time.
    """
    schema = frames.ddl_to_arrow_schema(_SCORED_SCHEMA)
    num_cells = _cell_count(filed, count)
    block_rows = min(_BLOCK_ROWS, max(_MIN_BLOCK_ROWS, 2 * count // num_cells))

    def score_cell(corpus: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(corpus) or not len(queries):
            return schema.empty_table()
        corpus_buckets = _indices_by_bucket(corpus)
        query_buckets = _indices_by_bucket(queries)
        groups = (
            (corpus_buckets[key], query_buckets[key])
            for key in corpus_buckets.keys() & query_buckets.keys()
        )
        query_ids = queries["id"].to_numpy()
        corpus_ids = corpus["id"].to_numpy()
        batches = [
            pa.record_batch([query_ids[left], corpus_ids[right], scores], schema=schema)
            for left, right, scores in _top_k_pairs(
                corpus, queries, groups, dimensions, k
            )
        ]
        return pa.Table.from_batches(batches, schema).combine_chunks()

    filed, visits = (
        side.groupBy("cell") for side in _split_skewed_cells(filed, visits, block_rows)
    )
    return filed.cogroup(visits).applyInArrow(score_cell, _SCORED_SCHEMA)


def _search_tables(
    corpus_df: DataFrame,
    query_df: DataFrame,
    tables: HashTables,
    table_ids: Sequence[int],
    count: int,
    k: int,
) -> DataFrame:
    """Return each query's top candidates from the hash tables in ``table_ids``."""
    num_cells = _cell_count(corpus_df, count * len(table_ids))

    def assign_cells(df: DataFrame, probing: bool) -> DataFrame:
        @F.arrow_udf("array<struct<cell: long, buckets: array<long>>>")
        def hash_to_cells(vectors: pa.Array) -> pa.Array:
            unit_vectors = _to_unit_vectors(vectors, tables.dimensions)
            get_buckets = tables.probe_order if probing else tables.buckets
            keys = np.column_stack(
                [get_buckets(unit_vectors, table_id) for table_id in table_ids]
            )
            return _group_buckets_by_cell(keys, num_cells)

        return df.withColumn("stop", F.explode(hash_to_cells("vector"))).select(
            *df.columns, "stop.*"
        )

    indexed_df = assign_cells(corpus_df, probing=False)
    probes_df = assign_cells(query_df, probing=True)
    return _score_buckets(
        indexed_df, probes_df, tables.dimensions, count * len(table_ids), k
    )


def _brute_force_fallback(
    corpus_df: DataFrame,
    query_df: DataFrame,
    top_k_df: DataFrame,
    tables: HashTables,
    count: int,
    k: int,
) -> DataFrame:
    """Run a blockwise brute-force search for queries with fewer than ``k`` candidates."""
    complete_df = (
        top_k_df.groupBy(F.col("query_id").alias("id"))
        .count()
        .filter(F.col("count") >= k)
    )
    incomplete_df = materialize(lookup(query_df, complete_df, ["id"], "anti"))
    if incomplete_df.isEmpty():
        return top_k_df.limit(0)
    single_bucket_cols = {"cell": F.lit(0), "buckets": F.array(F.lit(0))}
    probes_df = incomplete_df.withColumns(
        {"bar": F.lit(None).cast("double"), **single_bucket_cols}
    )
    indexed_df = corpus_df.withColumns(single_bucket_cols)
    return _score_buckets(indexed_df, probes_df, tables.dimensions, count, k)


def _exact_neighbours(
    corpus_df: DataFrame, sample: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each true neighbour's ``vector``, with the sample row index as ``query_id``."""
    queries = sample.append_column("bar", pa.nulls(len(sample), pa.float64()))
    schema = frames.ddl_to_arrow_schema(_SCORED_SCHEMA)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_pairs = [(np.arange(len(batch)), np.arange(len(queries)))]
            for left, right, scores in _top_k_pairs(
                batch, queries, all_pairs, dimensions, k
            ):
                yield pa.record_batch(
                    [left, batch["id"].take(right), scores], schema=schema
                )

    candidates_df = materialize(_cap_duplicate_vectors(corpus_df, k))
    top_k_df = _rank_top_k(
        candidates_df.mapInArrow(score_batches, _SCORED_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    pairs_df = candidates_df.join(F.broadcast(materialize(top_k_df)), "id")
    deduplicated_df = pairs_df.groupBy("query_id", "rank").agg(
        F.max("vector").alias("vector")
    )
    return deduplicated_df.toArrow()


def _tune_probe_count(
    max_probe_tables: HashTables,
    queries: np.ndarray,
    query_idx: np.ndarray,
    ground_truth: np.ndarray,
    recall: float,
    count: int,
) -> tuple[float, HashTables, float] | None:
    """Find the minimum probe count that reaches ``recall``.

    Return the cost per query, the tuned tables and their recall, or None if it is unreachable.
    """

    def evaluate(tables: HashTables) -> tuple[np.ndarray, float]:
        """Return the first probe to hit each true neighbour, and the fraction of rows scored."""
        first_hit = np.full(len(ground_truth), np.inf)
        num_scored = 0
        for table_id in range(tables.tables):
            probed = tables.probe_order(queries, table_id)
            hits = probed[query_idx] == tables.buckets(ground_truth, table_id)[:, None]
            first_hit = np.minimum(
                first_hit, np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)
            )
            home_buckets = np.sort(probed[:, 0])
            collisions = np.searchsorted(
                home_buckets, probed, "right"
            ) - np.searchsorted(home_buckets, probed)
            num_scored += collisions.sum() - len(queries)
        return first_hit, (num_scored + 1) / len(queries) ** 2

    required_probes = np.quantile(
        evaluate(max_probe_tables)[0], recall, method="higher"
    )
    if not np.isfinite(required_probes):
        return None
    tables = replace(max_probe_tables, probes=int(required_probes))
    first_hit, scored_fraction = evaluate(tables)
    cost = scored_fraction * count + _PROBE_COST * tables.tables * tables.probes
    return cost, tables, float(np.isfinite(first_hit).mean())
