import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import queries
from rollbook.llm.components import connected_components
from rollbook.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_links,
    near_duplicate_groups,
)
from rollbook.llm.set_relations import Tile
from tests.llm.corpora import (
    assert_matches_sql,
    to_multiset,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_groups(rows, threshold):
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in shingled_docs}
    for (a, left), (b, right) in combinations(shingled_docs, 2):
        if (
            None not in (a, b)
            and labels[a] != labels[b]
            and meets_jaccard_threshold(left, right, threshold)
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [
        (doc_id, len(shingle_set), labels[doc_id])
        for doc_id, shingle_set in shingled_docs
    ]


@pytest.fixture(scope="module")
def families():
    """Build near-duplicate clusters, a chain of overlapping texts, boilerplate and edge cases."""
    rng, texts = random.Random(3), []
    for seed, cluster_size in enumerate([120, 9, 4, 2, 2]):
        base_words = generate_words(seed, rng.randrange(60, 140))
        texts += [
            apply_random_edits(base_words, rng.randrange(7), rng)
            for _ in range(cluster_size)
        ]
    texts += [generate_words(9, 400)[start : start + 100] for start in range(0, 200, 8)]
    texts += [
        generate_words(10, 60) + generate_words(seed, rng.randrange(40))
        for seed in range(20, 50)
    ]
    rows = list(zip(rng.sample(range(-99, 900), len(texts)), map(" ".join, texts)))
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "É",
        "é",
        "a b c d e",
        "a b c d",
    ]
    return rows + list(enumerate(edge_cases, 1_000)) + [rows[0], (None, rows[1][1])]


@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
@settings(deadline=None, max_examples=300)
def test_tile_finds_each_similar_pair_once(sets, threshold):
    sets = sorted(sets, key=len)
    doc_freq = Counter(token for tokens in sets for token in tokens)
    sorted_tokens = [
        np.array(sorted(tokens, key=lambda token: (doc_freq[token], token)))
        for tokens in sets
    ]
    results = Tile(
        np.array([len(tokens) for tokens in sets]), sorted_tokens, threshold
    ).answers()
    pairs = [(a, b, overlap) for b, *matches in results for a, overlap in zip(*matches)]
    assert sorted(pairs) == [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]


def test_similar_sets_are_matched_with_single_probe(monkeypatch):
    probe_calls, original_probe = [], Tile._probe
    monkeypatch.setattr(
        Tile, "_probe", lambda tile, n: probe_calls.append(n) or original_probe(tile, n)
    )
    tile = Tile(np.full(30, 41), [np.arange(40)] * 30, Fraction(4, 5))
    assert sum(len(matches) for _, matches, _ in tile.answers()) == 30 * 29 // 2
    assert probe_calls == [29]


@pytest.mark.parametrize(
    "join", [JoinSettings(), JoinSettings(threshold=0.7, block_shingles=8_000)]
)
def test_groups_match_brute_force(spark, spread_out, families, join):
    result_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, families)), join
    )
    assert to_multiset(result_df.collect()) == to_multiset(
        brute_force_groups(families, join.ratio)
    )


def test_links_match_brute_force_across_tiles(spark, families):
    small_block_settings = JoinSettings(block_shingles=9_000)
    links_df, membership_df = jaccard_links(
        documents(spark, families), small_block_settings
    )
    canonical_ids = {}
    for doc_id, text in sorted(
        row for row in families if row[0] is not None and shingles(row[1])
    ):
        canonical_ids.setdefault(shingles(text), doc_id)
    assert to_multiset(links_df.collect()) == to_multiset(
        (a, b, len(left & right), len(left & right) / len(left | right))
        for (left, a), (right, b) in combinations(canonical_ids.items(), 2)
        if meets_jaccard_threshold(left, right, Fraction(4, 5))
    )
    assert to_multiset(membership_df.collect()) == to_multiset(
        (
            doc_id,
            len(shingles(text)),
            None if doc_id is None else canonical_ids.get(shingles(text), doc_id),
        )
        for doc_id, text in families
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short = generate_words(1, 104)
    long = generate_words(2, 60_000)
    texts = [
        short,
        short[:84],
        short[21:],
        long,
        long[:50_000],
        long[:30_000] + generate_words(3, 30_000),
    ]
    docs_df = with_clashing_columns(
        documents(spark, list(enumerate(map(" ".join, texts))))
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 2, 3, 5]


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7, None),
        (8, 8),
    ]
    components = dict(
        connected_components(documents(spark, edges, "a long, b long")).collect()
    )
    assert components == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 900], 500
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.near_duplicates, sample_dir, "documents")
