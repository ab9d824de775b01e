"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage is called as ``stage(spark, docs, sf_dir)``, where ``docs`` is the previous stage's
output and ``sf_dir`` is the corpus directory. Every stage except the last preserves its input
columns, including any extra ones. Empty input produces empty output at every stage.
"""

import argparse
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import frames, sentence_pieces
from rollbook.llm.jaccard_join import drop_near_duplicates
from rollbook.llm.mixing import expand_copies, mix_sources
from rollbook.llm.queries import (
    read_table,
    rotating_weights,
    with_toxicity,
    deduplicate_lines,
)
from rollbook.llm.words import WORD
from rollbook.session import build_session


def _pack_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select the required columns, plus a struct of all columns that operators cannot overwrite."""
    return docs.select(*required_cols, F.struct("*").alias("document"))


def _char_count(text: Column, reference_df: DataFrame) -> Column:
    return F.length(text).cast(reference_df.schema["n_chars"].dataType)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null and empty texts are kept."""
    scored = with_toxicity(spark, _pack_columns(docs, "text"), sf_dir)
    return scored.filter(~F.col("is_toxic")).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and line sequences, and drop documents this leaves with no words.

    ``n_chars`` is recomputed for shortened texts. All other rows are unchanged, including those
    with null or empty text.
    """
    deduplicated = deduplicate_lines(_pack_columns(docs, "doc_id", "text"))
    is_shortened = F.col("n_lines_removed") > 0
    n_chars = F.when(is_shortened, _char_count(F.col("text"), docs)).otherwise(
        F.col("document.n_chars")
    )
    document = (
        F.col("document").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    filtered = deduplicated.filter(~is_shortened | F.col("text").rlike(WORD))
    return filtered.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, and all rows with no words or no id."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Empty documents are dropped."""
    mixed = mix_sources(
        _pack_columns(docs, "doc_id", "text", "source"), rotating_weights
    )
    return expand_copies(mixed).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``n_tokens`` and ``token_ids``.

    The token columns are null when the text is null.
    """
    encoded = sentence_pieces.encode_documents(docs, sentence_pieces.read_model())
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", n_tokens, "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.run_with_scratch_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of the documents and their labels")
    parser.add_argument("result", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.result)
