"""Toxicity scoring with a classifier chain over the words and word stems of full texts.

Spark counts terms in a bounded sample of labelled documents and selects the most predictive ones.
The chain is fitted on those (see ``classifier_chain``), and then scores every document in one scan.
Features are binary (term presence), so a single slur in a long text is not diluted.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.llm.classifier_chain import ClassifierChain, fit_chain
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize, scratch_scope

# Common English keywords for each abuse category, for corpora with only a binary toxicity label.
SEED_WORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid",
    "degradation": "disgusting filth garbage pathetic scum trash vermin worthless",
    "threat": "beat hurt kill murder shoot stab strangle",
}

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7)
_MIN_DOC_FREQUENCY = 2
_MIN_ODDS_RATIO = 3


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels`` and join each to its document's ``text``.

    Takes the rows with the lowest id hashes. The sample is small enough to broadcast, which avoids
    shuffling the texts.
    """
    distinct_labels = labels.drop("text").dropna(subset=id_col).distinct()
    sampled_labels = distinct_labels.orderBy(
        F.xxhash64(id_col), *distinct_labels.columns
    ).limit(max_rows)
    texts = docs.select(id_col, F.col(text_col).alias("text"))
    return lookup(texts, F.broadcast(materialize(sampled_labels)), [id_col], "inner")


def with_seeded_categories(
    labelled: DataFrame,
    seeds: Mapping[str, str] = SEED_WORDS,
    *,
    overall: str = "toxic",
) -> DataFrame:
    """Add a label column per abuse category, derived from the ``overall`` label.

    A positive label becomes 1 if the text contains one of the category's seed words, else 0.
    Other labels, including nulls, carry over.
    """

    def derive_label(words: str) -> Column:
        has_seed_word = F.regexp_like(
            "text", F.lit(rf"(?iu)\b(?:{'|'.join(words.split())})\b")
        )
        label = F.col(overall).cast("int")
        return F.when(
            label > 0, F.coalesce(has_seed_word, F.lit(False)).cast("int")
        ).otherwise(label)

    return labelled.withColumns(
        {category: derive_label(words) for category, words in seeds.items()}
    )


def train_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 30_000,
    max_terms: int = 2_000,
    folds: int = 3,
    penalty: float = 1.0,
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain and its threshold on the label columns ``categories``, in order.

    Training uses at most ``max_rows`` distinct texts and ``max_terms`` terms, which bounds the data
    collected to the driver. Duplicate texts count once, with their maximum label. A null label
    excludes the row for that category, and a category with no positive rows is never predicted.
    """
    with scratch_scope(labelled.sparkSession):
        sample = _sample_distinct_texts(labelled, categories, max_rows, text_col)
        terms = _select_predictive_terms(sample, len(categories), max_terms)
        encode_udf = frames.make_arrow_udf(_make_term_encoder(terms), "array<short>")
        train_data = sample.select(
            "key", "labels", encode_udf("text").alias("present")
        ).toArrow()
    train_data = train_data.sort_by("key")
    y_true = np.array(train_data["labels"].to_pylist(), float).reshape(
        -1, len(categories)
    )
    fold_ids = train_data["key"].to_numpy() % folds
    return fit_chain(
        categories, terms, train_data["present"].to_numpy(), y_true, fold_ids, penalty
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, *, text_col: str = "text"
) -> DataFrame:
    """Add ``p_<category>`` probabilities, and ``is_toxic`` if any reaches the chain's threshold.

    Texts are never truncated, and null text is treated as empty. Rows are scored independently,
    without a shuffle, so duplicate rows get identical scores.
    """
    encode = _make_term_encoder(chain.terms)
    score_udf = frames.make_arrow_udf(
        lambda text: chain.probabilities(encode(text)), "array<double>"
    )
    scored = docs.select(
        F.struct("*").alias("row"),
        score_udf(F.col(text_col).cast("binary")).alias("chances"),
    )
    prob_cols = {
        f"p_{name}": F.col("chances")[i] for i, name in enumerate(chain.categories)
    }
    return frames.unpack_row(
        scored, {**prob_cols, "is_toxic": F.array_max("chances") >= chain.threshold}
    )


def _extract_words(text: bytes | None) -> set[str]:
    return set(_WORD.findall((text or b"").decode(errors="replace").lower()))


def _extract_terms(text: bytes) -> list[str]:
    """Return a text's distinct terms: words space-padded on both sides, stems only on the left."""
    words = _extract_words(text)
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return [*(f" {word} " for word in words), *(f" {stem}" for stem in stems)]


def _make_term_encoder(terms: Sequence[str]) -> Callable[[bytes | None], list[int]]:
    """Return a function that maps a text to the sorted indices of the terms it contains."""
    if not terms:
        return lambda text: []
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, term in enumerate(terms):
        automaton.add_word(term, index)
    automaton.make_automaton()
    return lambda text: sorted(
        {i for _, i in automaton.iter(f" {' '.join(_extract_words(text))} ")}
    )


def _sample_distinct_texts(
    labelled: DataFrame, categories: Sequence[str], max_rows: int, text_col: str
) -> DataFrame:
    """Return ``text`` and ``labels`` for the distinct texts with the lowest hashes (``key``)."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    labels = F.array(
        *((F.col(name).cast("double") >= 0.5).cast("int") for name in categories)
    )
    max_labels = F.array(*(F.max(F.col("labels")[i]) for i in range(len(categories))))
    distinct_texts = materialize(
        labelled.select(text.alias("text"), labels.alias("labels"))
        .groupBy(F.xxhash64("text").alias("key"), "text")
        .agg(max_labels.alias("labels"))
    )
    max_key = (
        distinct_texts.select("key")
        .orderBy("key")
        .limit(max_rows)
        .agg(F.max("key"))
        .first()[0]
    )
    return distinct_texts.filter(F.col("key") <= F.lit(max_key))


def _select_predictive_terms(
    sample: DataFrame, num_categories: int, max_terms: int
) -> list[str]:
    """Select the terms whose positive rate has the highest z-score against a category's base rate.

    A term must also reach a minimum odds ratio, which keeps common words out of the model.
    """
    labels = [F.col("labels")[i] for i in range(num_categories)]
    base_rates = sample.agg(*map(F.avg, labels)).first()

    def z_score(label: Column, rate: float) -> Column:
        positives = F.sum(label)
        doc_count = F.count(label)
        meets_odds_ratio = positives * (1 - rate) >= _MIN_ODDS_RATIO * rate * (
            doc_count - positives
        )
        return F.when(
            meets_odds_ratio,
            (positives - rate * doc_count) / F.sqrt(rate * (1 - rate) * doc_count + 1),
        )

    z_scores = [z_score(label, rate) for label, rate in zip(labels, base_rates) if rate]
    if not z_scores:
        return []

    def emit_terms(text: bytes, doc_labels: list[int | None]) -> Iterator[tuple]:
        yield doc_labels, _extract_terms(text)

    top_terms = (
        frames.flat_map_rows(
            sample.select("text", "labels"),
            emit_terms,
            "labels array<int>, terms array<string>",
        )
        .select("labels", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("holders"),
            F.array_max(F.array(*z_scores)).alias("surprise"),
        )
        .filter((F.col("holders") >= _MIN_DOC_FREQUENCY) & (F.col("surprise") > 0))
        .orderBy(F.desc("surprise"), "term")
        .limit(max_terms)
    )
    return [row.term for row in top_terms.collect()]
