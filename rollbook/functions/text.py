"""String helpers. Comparisons ignore case and trailing spaces but are accent-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_NAME_SQL = "concat({0}, ' ', {1})"
WORDS_SQL = "array_remove(split({0}, ' '), '')"


def folded(text: Column | str) -> Column:
    """Normalize a name or email for comparison: lowercase with no trailing spaces."""
    return F.lower(F.rtrim(text))


def text_length(text: Column | str) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def mentions(text: Column | str, substring: str) -> Column:
    """Check whether the text contains ``substring``, ignoring case. There are no wildcards."""
    return F.lower(text).contains(F.lower(F.lit(substring)))


def full_name(
    first_name_col: str = "first_name", last_name_col: str = "last_name"
) -> Column:
    """Concatenate the unmodified first and last names with a space; null if either is null."""
    return F.expr(FULL_NAME_SQL.format(first_name_col, last_name_col))
