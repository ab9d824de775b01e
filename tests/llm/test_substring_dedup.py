import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    assert_matches_sql,
    to_multiset,
    documents,
    apply_random_edits,
    generate_words,
    with_clashing_columns,
)


def brute_force_substring_dedup(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1 if doc_id is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id:
                removed.update(range(start, start + window))
        remaining_words = tuple(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), remaining_words


def outcome(df):
    return to_multiset(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.text.encode().split()))
        for row in df.collect()
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 900), (7, 3), (50, 5_000)])
def test_matches_brute_force(spark, spread_out, window, vocabulary):
    rng = random.Random(window)
    base_docs = [generate_words(seed, 150, vocabulary) for seed in range(6)]
    rows = []
    for doc_id in rng.sample(range(-50, 150), 70):
        start = rng.randrange(100)
        excerpt = apply_random_edits(
            rng.choice(base_docs)[start : start + rng.randrange(45, 150)], 1, rng
        )
        words = generate_words(doc_id + 999, rng.randrange(60), vocabulary) + excerpt
        rows.append((doc_id, rng.choice([" ", "\n", " \t\x0b"]).join(words)))
    full_text = " ".join(base_docs[0])
    rows += [
        (200, full_text),
        (200, full_text),
        (None, full_text),
        (201, None),
        (202, ""),
        (203, " \n "),
    ]
    rows += [
        (204, "é " * 90),
        (205, "é " * 60),
        (206, "é\u00a0é " * 60),
        (207, full_text.upper()),
    ]
    result = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), window=window
    )
    assert outcome(result) == to_multiset(brute_force_substring_dedup(rows, window))


@pytest.mark.parametrize("crowded_id", [None, 5])
def test_distributes_skewed_doc_id_across_partitions(spark, spread_out, crowded_id):
    passage = generate_words(0, 60)
    ids = [1, *[crowded_id] * 200, 9]
    rows = [
        (doc_id, " ".join(generate_words(n + 1, 20) + passage))
        for n, doc_id in enumerate(ids)
    ]
    result = remove_repeated_passages(documents(spark, rows), shard_bytes=2_000)
    assert outcome(result) == to_multiset(brute_force_substring_dedup(rows, 50))
    partition_sizes = to_multiset(result.select(F.spark_partition_id()).collect())
    assert max(partition_sizes.values()) < len(rows) / 2


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d b c d"), (2, " a\nb  c\td\n\ne f"), (3, "ab c d")]
    result = (
        remove_repeated_passages(documents(spark, rows), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["b c d b c d", " a\ne f", "ab c d"]
    assert [row.removed for row in result] == [[], [(1, 4)], []]


def test_removes_long_duplicate_spanning_multiple_automata(spark):
    words = generate_words(1, 220_000)
    rows = [(1, " ".join(words)), (2, " ".join(["new", *words, "end"]))]
    deduped_row = (
        remove_repeated_passages(documents(spark, rows)).filter("doc_id = 2").first()
    )
    assert (deduped_row.text, deduped_row.removed) == ("new end", [(1, 220_001)])


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.repeated_passages, sample_dir, "documents")
