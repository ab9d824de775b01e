"""Queries that run the operators with production settings on the tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<table>.parquet``. Every query reads its input table in full.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import sentence_pieces, toxicity
from rollbook.llm.jaccard_join import near_duplicate_groups
from rollbook.llm.line_dedup import remove_repeated_lines
from rollbook.llm.mixing import Source, mix_sources
from rollbook.llm.nearest_neighbours import fit_tables, nearest_neighbours
from rollbook.llm.pii import find_personal_data
from rollbook.llm.substring_dedup import remove_repeated_passages
from rollbook.llm.url_filter import judge_urls, build_rule_table
from rollbook.llm.words import WHITESPACE
from rollbook.sources.inputs import get_input_path

# Explicit allow and block rules for crawled domains and path prefixes.
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Hosts containing one of these tokens are blocked. Site rules take precedence.
BLOCKED_HOST_WORDS = "adult bets betting casino porn spam xxx".split()

# PII types that are counted per document.
COUNTED_PII_TYPES = ("email", "ip", "card", "phone")

QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(get_input_path(corpus_dir, name))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, returning word counts and a hash of each remaining text."""
    normalized_text = F.trim(F.regexp_replace("text", WHITESPACE, " "))
    return remove_repeated_passages(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, and the measured index recall."""
    embeddings = read_table(spark, corpus_dir, "embeddings")
    tables, recall = fit_tables(embeddings)
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return nearest_neighbours(embeddings, queries, tables).withColumn(
        "index_recall", F.lit(recall)
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's verdict and the site ``rule`` or ``keyword_rule`` that determined it."""
    rules = [
        *((verdict, rule, 1) for rule, verdict in SITE_RULES.items()),
        *(("block", f"*^{word}^*", 0) for word in BLOCKED_HOST_WORDS),
    ]
    is_site_rule = F.col("rule").isin(*SITE_RULES)
    return judge_urls(
        read_table(spark, corpus_dir, "pages"), build_rule_table(spark, rules)
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("keyword_rule"),
    )


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized data mixture."""
    mixed_df = mix_sources(read_table(spark, corpus_dir, "documents"), rotating_weights)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """Remove repeated runs of one or more lines, keeping the first occurrence.

    A run must have at least five words, 20 characters or three lines, since shorter repeats such as
    "Yes." occur by chance. The character threshold covers scripts written without spaces.
    """
    return remove_repeated_lines(docs, min_words=5, min_chars=20, gram=1)


def repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each text with duplicate lines and runs of lines removed, except for short ones."""
    deduplicated_df = deduplicate_lines(read_table(spark, corpus_dir, "documents"))
    return deduplicated_df.select("doc_id", "n_lines_removed", "text")


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document counts and a span hash for ``COUNTED_PII_TYPES``, plus all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def with_toxicity(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Add toxicity scores from a classifier chain trained on the corpus's labelled documents."""
    labels = read_table(spark, corpus_dir, "labels").select("doc_id", "toxic").dropna()
    labelled_df = toxicity.sample_labelled_documents(
        read_table(spark, corpus_dir, "documents"), labels
    )
    categories = [*toxicity.SEED_WORDS, "toxic"]
    chain = toxicity.train_chain(
        toxicity.with_seeded_categories(labelled_df), categories
    )
    return toxicity.score_toxicity(docs, chain)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's per-category probabilities and whether it is rejected as toxic."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    return with_toxicity(spark, docs, corpus_dir).drop("text")


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, corpus_dir, "documents"))


def token_ids(
    spark: SparkSession, corpus_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they decode back to its text."""
    model = sentence_pieces.read_model(model_path)
    encoded_df = sentence_pieces.encode_and_verify(
        read_table(spark, corpus_dir, "documents"), model
    )
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "token_ids", "round_trips")
