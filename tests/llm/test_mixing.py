import math
import random
from collections import defaultdict

import numpy as np
import pytest

from rollbook.llm import mixing, queries
from rollbook.llm.mixing import (
    expand_copies,
    mix_sources,
    round_rates,
    compute_source_targets,
)
from tests.llm.corpora import to_multiset, documents, with_clashing_columns

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    sources = (
        ["hot"] * 5_000 + ["a"] * 1_200 + ["B"] * 900 + ["é"] * 10 + [None] * 1_500
    )
    rows = [
        (n, "w\n" * rng.randrange(1, 90), source) for n, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "a"),
        (-2, "", "void"),
        (None, "a\u00a0b", "a"),
        (-3, "w " * 100_000, "hot"),
    ]
    return [*rows, *edge_cases, rows[-1]]


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    targets = compute_source_targets(
        np.array([10, 100, 890, 0]), np.array([3.0, 1, 1, 2]), 1, 3
    )
    assert targets.tolist() == [30, 300, 670, 0]
    assert compute_source_targets(
        np.array([10, 90]), np.array([1.0, 0]), 1, 3
    ).tolist() == [30, 0]


def test_rounding_preserves_total_and_expected_rates():
    rng = np.random.default_rng(1)
    word_counts = np.sort(rng.integers(1, 900, 200))[::-1]
    rates = rng.uniform(0, 3, 200)
    trials = np.array(
        [round_rates(rates, word_counts, rng.random(200)) for _ in range(400)]
    )
    assert abs(trials - rates).max() < 1
    assert abs(trials @ word_counts - rates @ word_counts).max() < 60
    assert abs(trials.mean(axis=0) - rates)[:150].max() < 0.15


@pytest.mark.parametrize("tilt", [0, 0.5, 1])
def test_exponentially_tilted_rates_meet_source_targets(
    spark, spread_out, corpus, tilt
):
    docs = with_clashing_columns(documents(spark, corpus, SOURCE_DOCS_SCHEMA))
    rows = mix_sources(docs, queries.rotating_weights, tilt=tilt).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(corpus)
    groups = group_by_source(rows)
    assert sum(group[0].target for group in groups.values()) == pytest.approx(
        sum(r.size for r in rows)
    )
    assert groups["a"][0].target == pytest.approx(2 * groups["B"][0].target)
    assert {row.copies for row in groups["é"]} == {3}
    assert all(row.copies <= 3 and abs(row.copies - row.rate) < 1 for row in rows)
    assert {row.copies for row in rows if not row.size} == {0}
    for group in groups.values():
        assert group[0].source_size == sum(row.size for row in group)
        assert sum(row.size * row.rate for row in group) == pytest.approx(
            group[0].target, rel=1e-4
        )
        multipliers = [
            math.log(r.rate) / r.size**tilt for r in group if 1e-200 < r.rate < 3
        ]
        assert not multipliers or np.ptp(multipliers) < 1e-9
        if tilt:
            assert sum(r.size * r.copies for r in group) == pytest.approx(
                group[0].target, rel=1e-3
            )


def test_is_deterministic_regardless_of_partitioning(spark, corpus):
    weights = {"hot": 1, "a": 2, None: 2}
    first_run = mix_sources(
        documents(spark, corpus, SOURCE_DOCS_SCHEMA), weights, budget=0.5
    )
    second_run = mix_sources(
        documents(spark, corpus[::-1], SOURCE_DOCS_SCHEMA).repartition(7),
        weights,
        budget=0.5,
    )
    assert to_multiset(first_run.collect()) == to_multiset(second_run.collect())
    expected_copies = to_multiset(
        (r.doc_id, n + 1) for r in first_run.collect() for n in range(r.copies)
    )
    assert (
        to_multiset(expand_copies(first_run).select("doc_id", "copy").collect())
        == expected_copies
    )
    assert first_run.filter("source = 'B' AND copies > 0").isEmpty()


def test_rejects_too_many_sources(spark, corpus, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="more than 2 sources"):
        mix_sources(documents(spark, corpus, SOURCE_DOCS_SCHEMA), {})


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            documents(spark, [], SOURCE_DOCS_SCHEMA), queries.rotating_weights
        ).collect()
        == []
    )


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    for group in group_by_source(
        queries.source_mix(spark, sample_dir).collect()
    ).values():
        assert sum(row.taken for row in group) == pytest.approx(
            group[0].target, rel=0.02
        )
