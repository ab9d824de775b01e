"""Substring deduplication with Aho-Corasick automata.

1. Each sliding window of words gets an anchor (a minimizer): the minimum hash of its short n-grams.
   Identical windows have the same anchor and adjacent windows usually do, so a small anchor table
   is enough to find all candidate segments that may contain duplicates.
2. The windows of the distinct segments are grouped by hash to find duplicates. Consecutive
   duplicate windows are merged into passages, extracted from the first document containing them.
3. Documents are hash-partitioned into shards. Each shard compiles its relevant passages into
   Aho-Corasick automata and scans all its documents with them.

Hashes only generate candidate passages. Words are removed only on an exact automaton match.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.llm.words import WORD, ngram_hashes
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)
_WORD_AND_WHITESPACE = re.compile(WORD.encode() + rb"\s*")

# Size limits: longer segments are split with overlap, and excess passages go into a new automaton.
_MAX_SEGMENT_WINDOWS = 2_000
_AUTOMATON_BYTES = 500_000

Span = tuple[int, int]


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 50,
    shard_bytes: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them, and always against the
    original input. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the
    remaining ``text`` with its formatting preserved, and the ``removed`` spans as zero-based,
    end-exclusive word offsets.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id have nothing removed and cause no removals from other rows. Texts
    may have any length; a task holds about ``shard_bytes`` of text at a time. Sharding on both id
    and text avoids skew from duplicate texts and from repeated or null ids.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    corpus = frames.select_utf8_text(docs, id_col, text_col)
    total_bytes = corpus.agg(F.sum(F.length("text") + 16)).first()[0] or 0
    num_shards = max(frames.get_shuffle_partitions(spark), total_bytes // shard_bytes)
    corpus = corpus.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards)).alias("shard"), "*"
    )
    passages = frames.run_with_scratch_cleanup(
        spark,
        lambda: _passages_by_shard(_find_candidate_segments(corpus, window), window),
    )
    schema = frames.ddl_to_arrow_schema(_RESULT_SCHEMA)

    def process_shard(shard_docs: pa.Table, shard_passages: pa.Table) -> pa.Table:
        rows = _deduplicate_shard(
            list(frames.iter_arrow_rows(shard_docs.select(["doc_id", "text"]).columns)),
            frames.iter_arrow_rows(
                shard_passages.select(["passage", "first_doc"]).columns
            ),
        )
        return pa.Table.from_batches(frames.to_record_batches(rows, schema), schema)

    return (
        corpus.groupBy("shard")
        .cogroup(passages.groupBy("shard"))
        .applyInArrow(process_shard, _RESULT_SCHEMA)
    )


def _window_anchors(words: list[bytes], window: int) -> np.ndarray:
    if len(words) < window:
        return np.empty(0, np.int64)
    ngram_size = max(1, window // 3)
    return sliding_window_view(
        ngram_hashes(words, ngram_size), window - ngram_size + 1
    ).min(axis=1)


def _emit_anchors(window: int, shard: int, doc_id: int, text: bytes) -> Iterator[tuple]:
    anchors = _window_anchors(text.split(), window)
    if len(anchors):
        yield shard, doc_id, anchors[np.append(True, anchors[1:] != anchors[:-1])]


def _emit_segments(
    window: int, shard: int, doc_id: int, text: bytes, shared: np.ndarray
) -> Iterator[tuple]:
    words = text.split()
    is_candidate = np.isin(_window_anchors(words, window), shared)
    boundaries = np.flatnonzero(np.diff(is_candidate, prepend=False, append=False))
    for run_start, run_end in boundaries.reshape(-1, 2).tolist():
        for start in range(run_start, run_end, _MAX_SEGMENT_WINDOWS):
            end = min(start + _MAX_SEGMENT_WINDOWS, run_end) + window - 1
            yield shard, doc_id, b" ".join(words[start:end])


def _find_candidate_segments(corpus: DataFrame, window: int) -> DataFrame:
    """Return the segments of each document whose windows share an anchor with another document."""
    docs_with_id = corpus.filter("doc_id IS NOT NULL")
    key_schema = "shard long, doc_id long"
    doc_anchors = frames.flat_map_rows(
        docs_with_id,
        partial(_emit_anchors, window),
        f"{key_schema}, anchors array<long>",
    )
    anchors = materialize(doc_anchors).select(
        "shard", "doc_id", F.explode("anchors").alias("anchor")
    )
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("recurs")
    )
    shared_anchors = materialize(
        lookup(anchors, anchor_flags.filter("recurs"), ["anchor"], "semi")
        .groupBy("shard", "doc_id")
        .agg(F.collect_set("anchor").alias("shared"))
    )
    candidate_docs = lookup(
        docs_with_id,
        frames.hint_shuffle_hash(shared_anchors),
        ["shard", "doc_id"],
        "inner",
    )
    return materialize(
        frames.flat_map_rows(
            candidate_docs,
            partial(_emit_segments, window),
            f"{key_schema}, text binary",
        )
    )


def _find_duplicate_runs(segments: DataFrame, window: int) -> DataFrame:
    """Find the runs of windows in each segment that duplicate an earlier ``source`` segment."""

    def hash_windows(
        segment_id: int, first_doc: int, last_doc: int, text: bytes
    ) -> Iterator[tuple]:
        yield segment_id, first_doc, last_doc, ngram_hashes(text.split(), window)

    windows = frames.flat_map_rows(
        segments.select("stretch", "first_doc", "last_doc", "text"),
        hash_windows,
        "stretch long, first_doc long, last_doc long, hashes array<long>",
    ).select(
        "stretch",
        "first_doc",
        "last_doc",
        F.posexplode("hashes").alias("place", "hash"),
    )
    first_occurrences = materialize(
        windows.groupBy("hash")
        .agg(
            F.min("first_doc").alias("source_doc"),
            F.min_by("stretch", "first_doc").alias("source"),
            F.min_by("place", "first_doc").alias("source_place"),
            F.max("last_doc").alias("last_doc"),
        )
        .filter("source_doc < last_doc")
        .drop("last_doc")
    )
    alignment_keys = ["stretch", "source", "source_doc", "shift"]
    window_spec = Window.partitionBy(*alignment_keys).orderBy("place")
    return materialize(
        lookup(windows, first_occurrences, ["hash"], "inner")
        .filter("source_doc < last_doc")
        .withColumn("shift", F.col("source_place") - F.col("place"))
        .repartition("stretch")
        .withColumn("run", F.col("place") - F.row_number().over(window_spec))
        .groupBy(*alignment_keys, "run")
        .agg(F.min("place").alias("place"), (F.count("*") + window - 1).alias("length"))
        .selectExpr(
            "stretch",
            "source",
            "source_doc",
            "bigint(place + shift) AS start",
            "length",
        )
    )


def _passages_by_shard(candidates: DataFrame, window: int) -> DataFrame:
    """Return the duplicate passages to search for in each shard, each with its first document."""
    segment_id = F.xxhash64("text").alias("stretch")
    segments = materialize(
        candidates.groupBy("text")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .select(segment_id, "first_doc", "last_doc", "text")
    )
    runs = _find_duplicate_runs(segments, window)
    spans = runs.groupBy("source").agg(
        F.collect_set(F.array("start", "length")).alias("spans")
    )
    sources = segments.select(F.col("stretch").alias("source"), "first_doc", "text")

    def extract_passages(
        source: int, first_doc: int, text: bytes, source_spans: np.ndarray
    ) -> Iterator[tuple]:
        words = text.split()
        for start, length in source_spans:
            yield source, start, length, first_doc, b" ".join(
                words[start : start + length]
            )

    passages = frames.flat_map_rows(
        lookup(sources, spans, ["source"], "inner"),
        extract_passages,
        "source long, start long, length long, first_doc long, passage binary",
    )
    segment_shards = candidates.groupBy(segment_id, "shard").agg(
        F.max("doc_id").alias("last_doc")
    )
    passage_keys = ["source", "start", "length"]
    shard_runs = lookup(segment_shards, runs, ["stretch"], "inner").filter(
        "source_doc < last_doc"
    )
    by_shard = lookup(
        shard_runs.select("shard", *passage_keys).distinct(),
        passages,
        passage_keys,
        "inner",
    )
    return by_shard.drop(*passage_keys)


def _normalize_whitespace(text: bytes) -> str:
    """Join and pad the words with single spaces so that only whole words match.

    Decodes as Latin-1, which maps each byte to one character.
    """
    return b" ".join([b"", *text.split(), b""]).decode("latin-1")


def _build_automata(
    passages: Iterable[tuple[bytes, int]],
) -> Iterator[ahocorasick.Automaton]:
    automaton, size = ahocorasick.Automaton(), 0
    for passage, first_doc in passages:
        key = _normalize_whitespace(passage)
        automaton.add_word(key, (len(key) - 1, first_doc))
        size += len(key)
        if size >= _AUTOMATON_BYTES:
            yield automaton
            automaton, size = ahocorasick.Automaton(), 0
    if size:
        yield automaton


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def _deduplicate_shard(
    documents: list[tuple[int | None, bytes]], passages: Iterable[tuple[bytes, int]]
) -> Iterator[tuple]:
    normalized_texts = [_normalize_whitespace(text) for _, text in documents]
    matches: list[list[Span]] = [[] for _ in documents]
    for automaton in _build_automata(passages):
        automaton.make_automaton()
        for (doc_id, _), normalized, doc_matches in zip(
            documents, normalized_texts, matches
        ):
            doc_matches += (
                (end - length, end)
                for end, (length, first_doc) in automaton.iter(normalized)
                if doc_id is not None and first_doc < doc_id
            )
            doc_matches[:] = _merge_spans(doc_matches)
    for (doc_id, text), normalized, doc_matches in zip(
        documents, normalized_texts, matches
    ):
        spans = _to_word_spans(normalized, doc_matches)
        deduplicated = _remove_spans(text, spans).decode(errors="replace")
        yield doc_id, normalized.count(" ") - 1, sum(
            end - start for start, end in spans
        ), deduplicated, spans


def _to_word_spans(normalized: str, matches: list[Span]) -> list[Span]:
    """Convert character spans, which start and end on a space, to word spans."""
    spans, char_offset, word_offset = [], 0, 0
    for start, end in matches:
        first_word = word_offset + normalized.count(" ", char_offset, start)
        char_offset = end
        word_offset = first_word + normalized.count(" ", start, end)
        spans.append((first_word, word_offset))
    return spans


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    if not spans:
        return text
    words = _WORD_AND_WHITESPACE.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words)
