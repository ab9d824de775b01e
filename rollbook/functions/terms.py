"""Academic term codes such as 24S1: a two-digit year (10 to 29), "S", and the semester (1 or 2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored with \z because $ would accept a trailing newline.
IS_TERM_SQL = r"upper(rtrim({0})) RLIKE '^[12][0-9]S[12]\\z'"


def normalize_term(term: Column | str = "term") -> Column:
    """Normalize a term code to its stored form: uppercase with no trailing spaces."""
    return F.upper(F.rtrim(term))


def is_term(term_col: str = "term") -> Column:
    """Check that the column contains a valid term code. Null input gives null."""
    return F.expr(IS_TERM_SQL.format(term_col))


def term_from_timestamp(timestamp: Column | str) -> Column:
    """Return the term code for a timestamp: S1 for January to June, S2 for July to December."""
    semester = F.when(F.month(timestamp) <= 6, "S1").otherwise("S2")
    return F.concat(F.date_format(timestamp, "yy"), semester)
