"""Rule-based URL filtering with an inverted token index, using only Spark built-in functions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
that occurs in the fewest URLs. URLs are joined to candidate rules on their tokens, and only those
rules' regexes are evaluated. The cost therefore scales with the number of URLs, not of rules.

A rule has the form ``host/path``. It matches its host and all subdomains when its path is a prefix
of the URL's path. ``*`` matches any characters within the host or the path, and ``^`` matches a
token boundary: ``*^casino^*/`` matches ``my-casino.example`` but not ``casinos.example``.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import frames
from rollbook.operators.joins import lookup
from rollbook.sources.inputs import create_dataframe
from rollbook.sources.scratch import materialize

_URL = r"://([^/?#]*)([^?#]*)"
_TOKEN = r"[A-Za-z0-9]+"

# A rule token is whole unless a wildcard, or the path's implicit trailing one, could extend it.
_WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# Added to every URL's tokens. Rules without a whole token are indexed under it.
_CATCH_ALL_TOKEN = ""

_BROADCAST_BYTES = 16_000_000


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, int]]
) -> DataFrame:
    """Build the rules DataFrame for ``judge_urls`` from (verdict, rule, priority) tuples."""
    return create_dataframe(spark, rules, "verdict string, rule string, priority int")


def judge_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has columns ``rule``, ``verdict`` and ``priority``. Matching rules are ranked by
    highest priority, then longest pattern, then block over allow, then last in code point order.
    If none matches, the rule is null and the verdict is ``default``. Rules with a null pattern or
    verdict are ignored, and a null priority is treated as 0.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.
    URLs are never truncated, and duplicate rows are preserved, each with its verdict.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    keys = {
        "host": _ascii_lower(F.regexp_extract(url, _URL, 1)),
        "path": F.regexp_extract(url, _URL, 2),
    }

    def find_best_rules() -> DataFrame:
        distinct_urls = materialize(
            pages.select(*(key.alias(name) for name, key in keys.items())).distinct()
        )
        token_array = F.array_append(
            _tokens(F.col("host"), F.col("path"), _TOKEN), _CATCH_ALL_TOKEN
        )
        tokens = distinct_urls.withColumn("token", F.explode(token_array))
        candidates = lookup(
            tokens,
            _broadcast_if_small(_build_rule_index(rules, tokens)),
            ["token"],
            "inner",
        )
        rank = F.struct("priority", F.length("rule").alias("length"), "verdict", "rule")
        return (
            candidates.filter(
                F.regexp_like(F.concat("host", "path"), F.col("expression"))
            )
            .groupBy(*keys)
            .agg(F.max(rank).alias("best"))
        )

    joined = frames.pack_and_join(
        pages,
        keys,
        frames.run_with_scratch_cleanup(pages.sparkSession, find_best_rules),
    )
    return frames.unpack_row(
        joined,
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit(default)),
        },
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _tokens(host: Column, path: Column, token_regex: str) -> Column:
    """Extract the distinct tokens of a host and a path. Path tokens are prefixed with a slash."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(token_regex), 0) for part in (host, path)
    )
    return F.array_union(
        host_tokens, F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\\.+?$|()\[\]{}]", r"\\$0")
    with_boundaries = F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY))
    return F.replace(with_boundaries, F.lit("*"), F.lit(wildcard_regex))


def _build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex (``expression``) and its rarest ``token``."""
    host = _ascii_lower(F.substring_index("rule", "/", 1))
    path = F.regexp_extract("rule", r"(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex(host, "[^/]*"),
        F.lit("(?![^/])"),
        _wildcard_to_regex(path, ".*"),
    )
    compiled_rules = rules.dropna(subset=["rule", "verdict"]).select(
        "rule",
        "verdict",
        F.coalesce("priority", F.lit(0)).alias("priority"),
        regex.alias("expression"),
        F.explode_outer(_tokens(host, F.concat(path, F.lit("*")), _WHOLE_TOKEN)).alias(
            "token"
        ),
    )
    token_counts = url_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    token_rank = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    return materialize(
        lookup(compiled_rules, token_counts, ["token"])
        .groupBy("rule", "verdict", "priority", "expression")
        .agg(
            F.coalesce(F.min(token_rank)["token"], F.lit(_CATCH_ALL_TOKEN)).alias(
                "token"
            )
        )
    )


def _broadcast_if_small(index: DataFrame) -> DataFrame:
    """Add a broadcast hint if the index's measured size allows; otherwise use a shuffle join."""
    row_bytes = F.octet_length(F.concat("rule", "verdict", "expression", "token")) + 100
    total_bytes = index.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(index) if total_bytes <= _BROADCAST_BYTES else index
