"""The abusive texts in these tests are synthetic."""

import numpy as np
import pytest

from rollbook.llm import queries, toxicity
from rollbook.llm.classifier_chain import fit_chain
from tests.llm.corpora import (
    to_multiset,
    documents,
    generate_words,
    with_clashing_columns,
)

LABELLED_DOCS_SCHEMA = "doc_id long, text string, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


@pytest.fixture(scope="module")
def chain(spark):
    rows = [(None, None, None, None, None), (900, "", 0, 0, 0)]
    for doc_id in range(400):
        is_insult = doc_id % 7 == 0
        is_threat = doc_id % 9 == 0
        words = (
            generate_words(doc_id, 30, 200)
            + [f"Numbskull{doc_id}"] * is_insult
            + ["smite!"] * is_threat
        )
        rows.append(
            (
                doc_id,
                " ".join(words),
                int(is_insult),
                int(is_threat),
                int(is_insult or is_threat),
            )
        )
    return toxicity.train_chain(
        documents(spark, rows + rows[:50], LABELLED_DOCS_SCHEMA), CATEGORIES
    )


def test_later_classifiers_use_earlier_probabilities(chain):
    assert (chain.chain_weights[2, :2] > 0).all()
    assert not np.triu(chain.chain_weights).any()


def test_overfitted_classifier_gets_low_chain_weight():
    """Each term occurs in only one fold, so it fits the training data but has no out-of-fold signal."""
    row_ids = np.arange(600)
    labels = (row_ids // 10 % 4 == 0).astype(float)
    term_indices = [[row_id // 10] for row_id in row_ids]
    terms = [f" t{number} " for number in range(60)]
    model = fit_chain(
        "ab", terms, term_indices, np.c_[labels, labels], row_ids // 10 % 3, 1.0
    )
    assert model.probabilities([0])[0] > 0.8
    assert model.chain_weights[1, 0] < 1


def test_handles_edge_cases_and_long_documents(spark, chain):
    long_text = " ".join(generate_words(1, 200_000, 200))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} SMITE"),
        (None, "numbskulls"),
        (2, ""),
    ]
    result = toxicity.score_toxicity(
        with_clashing_columns(documents(spark, rows)), chain
    )
    actual = result.selectExpr(
        "doc_id", "p_insult > 0.5", "p_threat > 0.5", "is_toxic"
    ).collect()
    non_toxic_rows = [(doc_id, False, False, False) for doc_id in (1, 2, 2, 3)]
    assert to_multiset(actual) == to_multiset(
        [*non_toxic_rows, (4, False, True, True), (None, True, False, True)]
    )


def test_handles_empty_inputs(spark, chain):
    assert toxicity.score_toxicity(documents(spark, []), chain).collect() == []
    empty_model = toxicity.train_chain(
        documents(spark, [], LABELLED_DOCS_SCHEMA), CATEGORIES
    )
    assert (
        not toxicity.score_toxicity(documents(spark, [(1, "smite")]), empty_model)
        .first()
        .is_toxic
    )


def test_sample_respects_max_rows(spark):
    docs = documents(spark, [(doc_id, "text") for doc_id in range(50)])
    labels = docs.selectExpr("doc_id", "0 AS toxic")
    assert toxicity.sample_labelled_documents(docs, labels, max_rows=7).count() == 7


def test_held_out_recall_and_false_positive_rate(spark, large_sample_dir):
    docs = queries.read_table(spark, large_sample_dir, "documents")
    labels = queries.read_table(spark, large_sample_dir, "labels")
    train_df = toxicity.sample_labelled_documents(docs, labels.filter("doc_id % 4 > 0"))
    categories = [*toxicity.SEED_WORDS, "toxic"]
    model = toxicity.train_chain(toxicity.with_seeded_categories(train_df), categories)
    test_df = docs.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    confusion = to_multiset(
        toxicity.score_toxicity(test_df, model).select("toxic", "is_toxic").collect()
    )
    assert (
        confusion[1, True] / (confusion[1, True] + confusion[1, False]) >= 0.85
    ), confusion
    assert (
        confusion[0, True] / (confusion[0, True] + confusion[0, False]) <= 0.015
    ), confusion
