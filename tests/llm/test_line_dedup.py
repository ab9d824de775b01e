import random
import re
from collections import defaultdict
from math import inf
from os.path import commonprefix

import pytest

from rollbook.llm import queries
from rollbook.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import to_multiset, documents, with_clashing_columns
from tests.support.sessions import get_physical_plan


def brute_force_line_dedup(rows, min_run):
    seen, results = set(), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines = text.split("\n")
        content = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.encode().strip())
        ]
        removed = set()
        for start in range(len(content) - min_run + 1):
            line_numbers, run = zip(*content[start : start + min_run])
            if run in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = len(removed), deduped_text
    return [(doc_id, *results.get((doc_id, text), (0, text))) for doc_id, text in rows]


def find_longest_matches(rows, min_run, min_words, min_chars):
    """Deduplicate using the longest earlier match at each line, without fixed-size windows."""
    seen_suffixes, results = defaultdict(list), {}
    for doc_id, text in sorted({row for row in rows if None not in row}):
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if line.encode().strip()]
        content = [lines[n].encode().strip() for n in line_numbers]
        removed = set()
        for start, line in enumerate(content):
            suffix = content[start:]
            run = max(
                (commonprefix([suffix, other]) for other in seen_suffixes[line]),
                key=len,
                default=[],
            )
            n_words = len(b" ".join(run).split())
            n_chars = len(b"".join(run).decode())
            if (
                len(run) >= min_run
                or n_words >= (min_words or inf)
                or n_chars >= (min_chars or inf)
            ):
                removed.update(
                    range(line_numbers[start], line_numbers[start + len(run) - 1] + 1)
                )
            seen_suffixes[line].append(suffix)
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results[doc_id, text] = len(removed), deduped_text
    return [(doc_id, *results.get((doc_id, text), (0, text))) for doc_id, text in rows]


@pytest.mark.parametrize(("min_run", "gram"), [(1, 1), (3, 2), (6, 2)])
def test_matches_brute_force(spark, spread_out, min_run, gram):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "c", "é d", "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in rng.sample(range(-99, 999), 120)
    ]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (1_000, None),
        (1_001, ""),
        (1_002, "\n\n\n\n"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_lines(docs, min_run=min_run, gram=gram)
    assert result.columns == docs.columns
    actual = result.select("doc_id", "n_lines_removed", "text").collect()
    assert to_multiset(actual) == to_multiset(brute_force_line_dedup(rows, min_run))


@pytest.mark.parametrize(
    ("min_run", "min_words", "min_chars"), [(3, 5, 20), (6, 6, None), (5, None, 12)]
)
def test_word_and_char_thresholds_match_brute_force(
    spark, spread_out, min_run, min_words, min_chars
):
    rng = random.Random(min_run)
    lines = ["a", "b", " b\r", "é d", "e \t f  g", "h i j k l", "字" * 20, "", "\t"]
    rows = [
        (doc_id, "\n".join(rng.choices([*lines, str(doc_id)], k=rng.randrange(20))))
        for doc_id in rng.sample(range(-99, 999), 150)
    ]
    rows += [
        rows[0],
        (None, rows[1][1]),
        (1_000, None),
        (1_001, ""),
        (1_002, "\n\n\n\n"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_lines(
        docs, min_run=min_run, min_words=min_words, min_chars=min_chars, gram=1
    )
    assert result.columns == docs.columns
    actual = result.select("doc_id", "n_lines_removed", "text").collect()
    assert to_multiset(actual) == to_multiset(
        find_longest_matches(rows, min_run, min_words, min_chars)
    )


def test_removes_one_or_two_line_duplicates_unless_short(spark, tmp_path):
    # The page texts are synthetic.
    notice = "Go to the top now"
    two_lines = "Log in\nor sign up"
    cjk_line = "字" * 20
    first_doc = (
        f"{notice}\nOK\n{two_lines}\n{cjk_line}\n\nthe last line of it\nYes\nNo\nEnd"
    )
    cases = [
        (first_doc, first_doc),
        (f"a\n{notice}\nb", "a\nb"),
        (f"c\n{two_lines}\nd", "c\nd"),
        (f"e\n{notice}\nOK\nf", "e\nf"),
        ("g\nYes\nNo\nh", "g\nYes\nNo\nh"),
        ("i\nYes\nNo\nEnd\nj", "i\nj"),
        (
            "said twice in one text\nk\nsaid twice in one text",
            "said twice in one text\nk",
        ),
        ("Log in", "Log in"),
        *((text, "") for text in (notice, two_lines, cjk_line, first_doc)),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.repeated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.text for row in result] == [expected for _, expected in cases]


def test_rejects_gram_size_that_would_miss_single_lines(spark):
    with pytest.raises(ValueError, match="gram must be 1"):
        remove_repeated_lines(documents(spark, []), min_words=5, gram=2)


def test_deduplicates_long_document_with_reversed_lines(spark):
    lines = [f"this is line number {number}" for number in range(100_000)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["first", *reversed(lines), "last"]))]
    result = (
        queries.deduplicate_lines(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert result == [(*rows[0], 0), (2, "first\nlast", 100_000)]


def test_deduplicates_long_document(spark):
    body = "\n".join(f"line {number}" for number in range(100_000))
    rows = [(1, body), (2, f"first\n{body}\nlast")]
    result = remove_repeated_lines(documents(spark, rows)).orderBy("doc_id").collect()
    assert result == [(1, body, 0), (2, "first\nlast", 100_000)]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir, writes):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.repeated_lines(spark, sample_dir)
    assert to_multiset(result.collect()) == to_multiset(
        find_longest_matches(list(map(tuple, rows)), 3, 5, 20)
    )
    plans = [get_physical_plan(result), *(write.plan for write in writes)]
    assert not re.search("Python|Pandas|Arrow", "".join(plans))
