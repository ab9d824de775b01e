from collections import Counter

import corpus_pipeline
from rollbook.llm import queries
from rollbook.sources.scratch import materialize
from tests.llm.corpora import documents, generate_words, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, corpus_dir):
    results, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir))
        results[name] = docs.collect()
    return results


def test_each_stage_handles_edge_case_rows(spark, sample_dir):
    footer = "first line\nsecond line\nthird line"
    long_text = " ".join(generate_words(1, 30_000))
    # The toxic text is synthetic.
    texts = {
        1: f"own words\n{footer}",
        2: "you stupid idiot, you pathetic moron, you worthless loser",
        3: f"other words\n{footer}",
        4: footer,
        5: long_text,
        6: f"{long_text} and a little more",
        7: None,
        8: "",
        None: "no id",
    }
    rows = [
        (n, text, None, None, text and len(text) or None) for n, text in texts.items()
    ]
    docs = with_clashing_columns(documents(spark, [*rows, rows[0]], DOCS_SCHEMA))
    results = run_stages(spark, docs, sample_dir)
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["toxicity"] == Counter([1, 1, 3, 4, 5, 6, 7, 8, None])
    assert ids_by_stage["line_dedup"] == Counter([1, 1, 3, 5, 6, 7, 8, None])
    assert ids_by_stage["near_duplicates"] == Counter([1, 1, 3, 5, 7, 8, None])
    assert (
        ids_by_stage["source_mix"]
        == ids_by_stage["sentencepiece"]
        == Counter([1, 1, 3, 5, None])
    )
    deduped_row = next(row for row in results["source_mix"] if row.doc_id == 3)
    assert (deduped_row.text, deduped_row.n_chars, deduped_row.size) == (
        "other words",
        11,
        "extra",
    )


def test_removes_single_duplicate_line(spark, tmp_path):
    footer = "one footer under every text"
    texts = {1: f"own words\n{footer}", 2: f"other words\n{footer}", 3: footer}
    rows = [(n, text, None, None, len(text)) for n, text in texts.items()]
    docs = documents(spark, rows, DOCS_SCHEMA)
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    actual = deduped_df.select("doc_id", "text", "n_chars").orderBy("doc_id").collect()
    assert actual == [(1, texts[1], len(texts[1])), (2, "other words", 11)]


def test_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], DOCS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    documents(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filters_mixes_and_tokenizes_sample_corpus(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    toxic_labels = (
        queries.read_table(spark, sample_dir, "labels").filter("toxic = 1").collect()
    )
    copy_counts = Counter(row.doc_id for row in rows)
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)
    assert set(copy_counts.values()) == {1, 2, 3}
    assert sum(row.doc_id in copy_counts for row in toxic_labels) <= 0.2 * len(
        toxic_labels
    )
