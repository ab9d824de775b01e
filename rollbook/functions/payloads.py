"""Validate JSON stored in string columns and extract values from it.

Spark's parser is fast, but rejects duplicate keys, deep nesting and long numbers or keys, all of
which are valid JSON. Such input goes through a fallback parser built from regular expressions and
array functions, which is non-recursive and has none of these limits.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON grammar, except for bracket matching. Possessive quantifiers avoid regex stack overflows.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = f"{_STRING}|{_NUMBER}|true|false"
_KEY = f"{_STRING}{_WHITESPACE}:{_WHITESPACE}"
_ITEM = (
    rf"(?:\[{_WHITESPACE}(?!\])|\{{{_WHITESPACE}{_KEY})*+"
    rf"(?>{_SCALAR}|null|\[{_WHITESPACE}\]|\{{{_WHITESPACE}\}})[\]}} \t\n\r]*+"
)
_ITEMS = rf"\A{_WHITESPACE}{_ITEM}(?:,{_WHITESPACE}(?:{_KEY})?+{_ITEM})*+\z"

_ESCAPE_TOKEN_PATTERN = r"[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]..|\\u....|\\."

# Input of up to this many bytes cannot hit any of Spark's parser limits.
_SAFE_PARSE_LIMIT = 1_000

_FIRST_CHAR_SQL = r"left(trim(LEADING ' \t\n\r' FROM $text), 1)"

# Spark's parser ignores trailing content after the first value. To detect it, parse the text as
# the first element of an array and check that the second element is the sentinel we appended. The
# sentinel is the text's own MD5 digest, which the text cannot contain.
_PARSES_SQL = """md5($text) <=> try_variant_get(
    try_parse_json(concat('[', $text, ',"', md5($text), '"]')), '$[1]', 'string')"""

# Reduce the text to its brackets. Each comma becomes a closing and an opening bracket of the
# container type it requires: braces if a key follows, square brackets otherwise.
_BRACKETS_SQL = (
    rf"""replace(replace(replace(regexp_replace($text, r'{_STRING}|[^"\[\]{{}},:]++', ''),"""
    " ',:', '}{'), ',', ']['), ':', '')"
)

# A bracket's depth is derived from its position and its rank among the opening (or closing)
# brackets. Sorted by depth and position, the nth opening bracket matches the nth closing bracket.
_BALANCED_BRACKETS_SQL = f"""forall(
    array(transform(split({_BRACKETS_SQL}, ''), (symbol, place) -> struct(symbol, place))),
    brackets -> forall(
        zip_with(
            sort_array(transform(filter(brackets, b -> b.symbol IN ('[', '{{')),
                (b, n) -> struct(2 * n - b.place AS depth, b.place, b.symbol = '[' AS square))),
            sort_array(transform(filter(brackets, b -> b.symbol IN (']', '}}')),
                (b, n) -> struct(b.place - 2 * n - 1 AS depth, b.place, b.symbol = ']' AS square))),
            (opening, closing) -> closing.depth >= 0 AND opening.square = closing.square),
        paired -> paired <=> true))"""

_IS_JSON_SQL = f"{_FIRST_CHAR_SQL} IN ('{{', '[') AND ({_PARSES_SQL} OR $text RLIKE r'{_ITEMS}' AND {_BALANCED_BRACKETS_SQL})"

# The same expression as a format template for use in checks, with {0} as the column placeholder.
IS_JSON_SQL = _IS_JSON_SQL.replace("{", "{{").replace("}", "}}").replace("$text", "{0}")


def is_json(json_col: str) -> Column:
    """Check that the column is exactly one well-formed JSON object or array. Null input gives null.

    There is no size or depth limit, and duplicate keys are allowed.
    """
    return F.expr(IS_JSON_SQL.format(json_col))


def json_kind(json_col: str) -> Column:
    """Return the top-level type, 'object' or 'array', of a value that passes ``is_json``."""
    return F.when(
        F.expr(_FIRST_CHAR_SQL.replace("$text", json_col)) == "{", "object"
    ).otherwise("array")


def json_value(json_col: str, path: str) -> Column:
    """Extract the scalar at a path such as ``$.a.b`` as a string.

    Returns null if the value is missing, null, an object or an array. Integers are returned exactly
    as written. For duplicate keys, the first value is used.
    """
    if not re.fullmatch(r"\$(\.\w+)+", path):
        raise ValueError(f"{path} is not a path of keys")
    fallback_value = F.when(
        is_json(json_col), _scan_json_path(json_col, path.split(".")[1:])
    )

    def apply_fallback(value: Column) -> Column:
        # Spark's output does not distinguish a nested value from a string of JSON, or -0 from 0.
        is_ambiguous = F.left(value, F.lit(1)).isin("{", "[") | (value == "0")
        return F.when(
            is_ambiguous | (F.octet_length(json_col) > _SAFE_PARSE_LIMIT),
            fallback_value,
        ).otherwise(value)

    # Bind the value to a lambda argument so that it is extracted once rather than once per use.
    return F.transform(F.array(F.get_json_object(json_col, path)), apply_fallback)[0]


def _scan_json_path(json_col: str, keys: list[str]) -> Column:
    """Extract the scalar at ``keys`` from well-formed JSON, tracking depth and matched keys."""
    tokens = F.regexp_extract_all(
        json_col, F.lit(rf"{_KEY}(?:{_SCALAR})?+|{_STRING}|[\[\]{{}}]"), 0
    )

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        on_path = (
            (state["matched"] >= depth - 1)
            & (depth <= len(keys))
            & token.rlike(f"^{_KEY}")
        )
        key_matches = _decode_json_string(F.regexp_extract(token, _STRING, 0)) == F.get(
            F.lit(keys), depth - 1
        )
        value = F.when(
            key_matches & (depth == len(keys)), F.regexp_replace(token, f"^{_KEY}", "")
        )
        next_state = state.withField(
            "matched", F.when(key_matches, depth).otherwise(depth - 1)
        )
        return (
            F.when(token.isin("[", "{"), state.withField("depth", depth + 1))
            .when(token.isin("]", "}"), state.withField("depth", depth - 1))
            .when(
                state["value"].isNull() & on_path, next_state.withField("value", value)
            )
            .otherwise(state)
        )

    def extract_value(state: Column) -> Column:
        value = state["value"]
        return F.when(value.startswith('"'), _decode_json_string(value)).when(
            value != "", value
        )

    initial_state = F.expr(
        "struct(0 AS depth, 0 AS matched, CAST(NULL AS STRING) AS value)"
    )
    return F.aggregate(tokens, initial_state, consume_token, extract_value)


def _decode_json_string(literal: Column) -> Column:
    """Decode a JSON string literal. Only individual escape sequences go through Spark's parser."""

    def unescape(part: Column) -> Column:
        parsed = F.get_json_object(F.concat(F.lit('["'), part, F.lit('"]')), "$[0]")
        return F.when(part.startswith("\\"), parsed).otherwise(part)

    body = F.substring(literal, 2, F.length(literal) - 2)
    parts = F.regexp_extract_all(body, F.lit(_ESCAPE_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(parts, unescape), "")
