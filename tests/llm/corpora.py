"""Helpers for building small synthetic test corpora."""

import random
from collections import Counter

import duckdb

from rollbook.plain_sql import load_job_sql
from rollbook.sources.inputs import create_dataframe

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row version size shard hash token cut windows chances rate copies best bucket id vector "
    "n_lines_removed component_id fingerprint host rule is_toxic token_ids document"
).split()


def documents(spark, rows, schema="doc_id long, text string"):
    return create_dataframe(spark, rows, schema).repartition(3)


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in [*CLASHING_COLUMNS, "a.b"])
    )


def generate_words(seed, length, vocab_size=5_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"e{rng.randrange(4)}"][
            : rng.randrange(2)
        ]
    return words


def to_multiset(rows):
    return Counter(map(tuple, rows))


def assert_matches_sql(spark, query, corpus_dir, table):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(load_job_sql(query))
    result_df = query(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert to_multiset(result_df.collect()) == to_multiset(expected.fetchall())
