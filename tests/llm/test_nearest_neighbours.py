from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from rollbook.llm import nearest_neighbours as search
from rollbook.llm import queries
from rollbook.llm.multiprobe import HashTables
from tests.llm.corpora import documents, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def cosine_similarity(left, right):
    return float(np.dot(left, right) / (np.linalg.norm(left) * np.linalg.norm(right)))


def compute_recall(results, vectors, query_ids):
    """Validate ranks and scores, then return recall@5 against an exact search."""
    neighbours_by_query, hits = defaultdict(list), 0
    for row in sorted(results):
        neighbours_by_query[row.query_id].append(row)
        assert row.score == pytest.approx(
            cosine_similarity(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    assert set(neighbours_by_query) == set(query_ids)
    for query_id, neighbours in neighbours_by_query.items():
        assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5]
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        hits += len({n for _, n in ranked[:5]} & {row.vec_id for row in neighbours})
    return hits / (5 * len(neighbours_by_query))


def test_probes_buckets_in_order_of_distance_from_query():
    tables = HashTables(dimensions=8, tables=1, hashes=3, width=1.0, probes=27)
    query = np.random.default_rng(1).standard_normal((1, 8))
    (projected,) = tables._project(query, 0)
    slots = np.floor(projected)
    offsets = projected % 1

    def squared_distance(perturbation):
        return sum(
            {-1: x, 0: 0, 1: 1 - x}[step] ** 2 for step, x in zip(perturbation, offsets)
        )

    perturbations = np.array(
        sorted(product((-1, 0, 1), repeat=3), key=squared_distance)
    )
    assert (
        tables.probe_order(query, 0)[0].tolist()
        == tables._key(slots + perturbations, 0).tolist()
    )


def test_recall_on_skewed_clusters_with_small_blocks(spark, spread_out, monkeypatch):
    monkeypatch.setattr(search, "_BLOCK_ROWS", 16)
    rng = np.random.default_rng(2)
    points = rng.standard_normal((30, 16))[rng.integers(30, size=1_500)]
    points += 0.15 * rng.standard_normal(points.shape)
    points[::3] = points[0]
    df = documents(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    tables, measured_recall = search.fit_tables(df, tables=4)
    results = search.nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), tables
    ).collect()
    assert tables.hashes > 2 and measured_recall >= 0.97
    assert compute_recall(results, dict(enumerate(points)), range(0, 1_500, 20)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_shuffles_query_once_per_cell_regardless_of_probe_count(spark, monkeypatch):
    points = np.random.default_rng(3).standard_normal((200, 8))
    df = documents(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    tables = HashTables(dimensions=8, tables=2, hashes=6, width=2.0, probes=100)
    score_buckets = search._score_buckets
    probe_rows = []

    def score_buckets_spy(indexed_df, probes_df, *args):
        probe_rows.extend(probes_df.collect())
        return score_buckets(indexed_df, probes_df, *args)

    monkeypatch.setattr(search, "_score_buckets", score_buckets_spy)
    results = search.nearest_neighbours(df, df.filter("vec_id < 10"), tables).collect()
    assert len(probe_rows) <= 10 * 16
    assert (
        sum(len(row.buckets) for row in probe_rows)
        == 10 * tables.tables * tables.probes
    )
    assert compute_recall(results, dict(enumerate(points)), range(10)) >= 0.9


def test_handles_edge_case_vectors_and_empty_buckets(spark):
    valid_rows = [
        (1, [1.0, 0]),
        (2, [2.0, 0]),
        (2, [2.0, 0]),
        (3, [1e300]),
        (4, [-1e-300, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0],
        [1.0, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    df = documents(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1.0, 0])],
        VECTORS_SCHEMA,
    )
    df = with_clashing_columns(df)
    narrow_tables = HashTables(dimensions=2, tables=1, hashes=8, width=0.01, probes=1)
    for tables in (narrow_tables, search.fit_tables(df, tables=1)[0]):
        result = search.nearest_neighbours(
            df, df.filter("vec_id = 1 OR vec_id > 4"), tables
        )
        assert sorted(result.collect()) == [
            (1, 1, 2, 1.0),
            (1, 2, 3, 1.0),
            (1, 3, 4, -1.0),
        ]


def test_handles_empty_input(spark):
    df = documents(spark, [], VECTORS_SCHEMA)
    assert search.nearest_neighbours(df, df, search.fit_tables(df)[0]).collect() == []


def test_query_meets_recall_target(spark, large_sample_dir):
    embeddings_df = queries.read_table(spark, large_sample_dir, "embeddings")
    vectors = {row.vec_id: np.array(row.embedding) for row in embeddings_df.collect()}
    results = queries.similar_embeddings(spark, large_sample_dir).collect()
    assert compute_recall(results, vectors, [n for n in vectors if n % 50 == 0]) >= 0.9
