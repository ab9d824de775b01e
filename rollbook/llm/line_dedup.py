"""Line deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions.

1. Each line, or each few consecutive lines, is hashed into a gram, and the least gram of every
   window becomes a fingerprint. A window is a fixed number of lines, or fewer that hold enough
   words or characters. Two equal windows are sure to select the same gram.
2. The positions of equal fingerprints are joined.
3. Each match is extended over the lines before and after it, in every way that fills a window.
   Positions meet the earliest one with the same extension, never each other, so a line that a third
   of the corpus holds costs no more than its number of occurrences.
4. Overlapping windows of a later position form the run that is deleted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import materialize

_WHITESPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_run: int = 3,
    min_words: int | None = None,
    min_chars: int | None = None,
    gram: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Delete every run of lines that is long enough and has begun earlier in the corpus.

    A run is long enough with ``min_words`` words, ``min_chars`` characters or ``min_run`` lines,
    whichever it reaches first. A single line can reach the first two, so they need a ``gram`` of 1.

    Earlier means in a document with a smaller id, or higher up in the same one, so the first
    occurrence of a line always stays. Lines end at a line feed, and are measured and compared, by
    64-bit hashes, without the blanks around them. Blank lines neither count towards a run nor break
    it; those inside a deleted window go with it. ``gram`` changes the cost but not the result.

    Returns the rows with their text shortened and with ``n_lines_removed``. Null and empty texts
    stay as they are, and a text that is repeated as a whole becomes empty. Rows without an id take
    no part. Equal rows get equal results; different texts of one id are ordered by their hash. The
    work on a text grows in proportion to its length.
    """
    if not 1 <= gram <= min_run:
        raise ValueError("gram must lie between 1 and min_run")
    given = {"words": min_words, "chars": min_chars}
    min_sizes = {unit: size for unit, size in given.items() if size is not None}
    if min_sizes and gram != 1:
        raise ValueError("gram must be 1 when min_words or min_chars is given")
    text = F.col(text_col)
    keys = {"doc_id": F.col(id_col).cast("long"), "version": F.xxhash64(text)}

    def repeats() -> DataFrame:
        named = [key.alias(name) for name, key in keys.items()]
        content = _non_blank_lines(text, min_sizes)
        lined = docs.select(*named, content.alias("lines")).filter("doc_id IS NOT NULL")
        selected = frames.evaluate_once(
            F.col("lines"), lambda lines: _winnow(lines, min_run, min_sizes, gram)
        )
        fingerprints = materialize(lined.select(*keys, F.inline(selected)))
        return (
            _find_duplicate_windows(fingerprints, min_run, min_sizes, gram)
            .groupBy(*keys)
            .agg(
                F.sort_array(F.collect_set(F.struct("first", "last"))).alias("windows")
            )
        )

    judged = frames.pack_and_join(
        docs, keys, frames.run_with_scratch_cleanup(docs.sparkSession, repeats)
    )
    before = F.col("row")[text_col]
    hit = F.col("windows").isNotNull()
    cut = frames.evaluate_once(
        F.split(before, "\n"), lambda lines: _remove_windows(lines, F.col("windows"))
    )
    return frames.unpack_row(
        judged.withColumn("cut", F.when(hit, cut)),
        {
            text_col: F.coalesce("cut.text", before),
            "n_lines_removed": F.coalesce("cut.removed", F.lit(0)).cast("long"),
        },
    )


def _non_blank_lines(text: Column, min_sizes: Mapping[str, int]) -> Column:
    """The ``number``, from 1, the ``hash`` and the needed sizes of each line that is not blank."""

    def size(line: Column, unit: str) -> Column:
        if unit == "chars":
            return F.length(line)
        # Words beyond those that fill a window decide nothing, so they are not split.
        return F.size(F.split(line, f"[{_WHITESPACE}]+", min_sizes[unit]))

    def described(line: Column, index: Column) -> Column:
        trimmed = F.btrim(line, F.lit(_WHITESPACE))
        sizes = [size(trimmed, unit).alias(unit) for unit in min_sizes]
        content = F.struct(
            (index + 1).alias("number"), F.xxhash64(trimmed).alias("hash"), *sizes
        )
        return F.when(trimmed != "", content)

    return F.array_compact(F.transform(F.split(text, "\n"), described))


def _starts(items: Column, length: int) -> Column:
    """The positions at which ``length`` consecutive items begin."""
    return F.sequence(F.lit(1), F.size(items) - length + 1)


def _line_ngram_hashes(lines: Column, gram: int) -> Column:
    """The hash of each ``gram`` consecutive lines."""
    starts = _starts(lines, gram)
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(lines, start, gram)["hash"])
    )


def _argmin(grams: Column) -> Column:
    """How many grams come before the first of the least ones."""
    return F.array_position(grams, F.array_min(grams)).cast("int") - 1


def _meets_min_size(run: Column, min_run: int, min_sizes: Mapping[str, int]) -> Column:
    """Whether a run has enough lines, words or characters to be deleted where it is repeated."""
    enough = F.size(run) >= min_run
    for unit, size in min_sizes.items():
        enough |= (
            F.aggregate(run[unit], F.lit(0), lambda total, more: total + more) >= size
        )
    return enough


def _winnow(
    lines: Column, min_run: int, min_sizes: Mapping[str, int], gram: int
) -> Column:
    """A text's fingerprints, each with the lines ``around`` it and its ``offset`` among them."""
    shortest = 1 if min_sizes else min_run

    def selected(grams: Column) -> Column:
        def least_in(start: Column, length: int) -> Column:
            is_window = _meets_min_size(
                F.slice(lines, start, length), min_run, min_sizes
            )
            return F.when(
                is_window, start + _argmin(F.slice(grams, start, length - gram + 1))
            )

        def minima_from(start: Column) -> Column:
            return F.array(
                *(least_in(start, length) for length in range(shortest, min_run + 1))
            )

        def fingerprint(position: Column) -> Column:
            offset = F.least(position - 1, F.lit(min_run - gram))
            return F.struct(
                F.element_at(grams, position).alias("fingerprint"),
                offset.alias("offset"),
                F.slice(lines, position - offset, offset + min_run).alias("around"),
            )

        minima = F.flatten(F.transform(_starts(lines, shortest), minima_from))
        return F.transform(F.array_distinct(F.array_compact(minima)), fingerprint)

    return F.when(
        F.size(lines) >= shortest,
        frames.evaluate_once(_line_ngram_hashes(lines, gram), selected),
    )


def _find_duplicate_windows(
    fingerprints: DataFrame, min_run: int, min_sizes: Mapping[str, int], gram: int
) -> DataFrame:
    """The ``first`` and ``last`` line of each extended match that an earlier position has too."""
    recurring = fingerprints.groupBy("fingerprint").count().filter("count > 1")
    back, window = F.col("back"), F.col("window")
    extended = materialize(
        lookup(fingerprints, recurring, ["fingerprint"], "semi")
        .withColumn("back", F.explode(F.sequence(F.lit(0), "offset")))
        .withColumn("length", F.explode(F.sequence(back + gram, F.lit(min_run))))
        .withColumn(
            "window", F.slice("around", F.col("offset") - back + 1, F.col("length"))
        )
        .filter(_meets_min_size(window, min_run, min_sizes))
        # A window may hold several fingerprints; it is written once, for the one that it selects.
        .filter(frames.evaluate_once(_line_ngram_hashes(window, gram), _argmin) == back)
        .select(
            F.xxhash64("fingerprint", "back", window["hash"]).alias("match"),
            "doc_id",
            "version",
            window[0]["number"].alias("first"),
            F.element_at(window, -1)["number"].alias("last"),
        )
    )
    position = F.struct("doc_id", "version", "first")
    earliest = extended.groupBy("match").agg(F.min(position).alias("earliest"))
    return lookup(extended, earliest, ["match"], "inner").filter(
        position > F.col("earliest")
    )


def _remove_windows(lines: Column, windows: Column) -> Column:
    """The ``text`` of the lines between the sorted windows, and how many were ``removed``.

    A window inside another opens no gap: its extension to the other's end is a repeated window too.
    """
    gaps = F.zip_with(
        F.array_prepend(windows["last"], 0),
        F.array_append(windows["first"], F.size(lines) + 1),
        lambda after, before: F.slice(
            lines, after + 1, F.greatest(before - after - 1, F.lit(0))
        ),
    )
    return frames.evaluate_once(
        F.flatten(gaps),
        lambda kept: F.struct(
            F.array_join(kept, "\n").alias("text"),
            (F.size(lines) - F.size(kept)).alias("removed"),
        ),
    )
