"""Text normalisation: null tokens, Unicode stripping, case and ZIP padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw values that mean "no value" when they are the whole cell.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None")

# Characters treated as surrounding whitespace: the Unicode whitespace set,
# including tabs, line breaks, no-break and ideographic spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _sql_literal(text: str) -> str:
    return "'" + "".join(f"\\u{ord(ch):04x}" if not ch.isalnum() else ch for ch in text) + "'"


# The same sets as Spark SQL text, for expressions built over many columns at once.
NULL_TOKENS_SQL = "(" + ", ".join(_sql_literal(t) for t in NULL_TOKENS) + ")"
WHITESPACE_SQL = _sql_literal(WHITESPACE)


def null_if_token_sql(column: str) -> str:
    return f"CASE WHEN `{column}` IN {NULL_TOKENS_SQL} THEN NULL ELSE `{column}` END"


def strip_sql(expr: str) -> str:
    return f"btrim({expr}, {WHITESPACE_SQL})"


def null_if_token(c: Column) -> Column:
    """Null when the cell is null or exactly one of the null tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strip(c: Column) -> Column:
    """Remove surrounding Unicode whitespace, keeping inner text and case."""
    return F.btrim(c, F.lit(WHITESPACE))


def strip_lower(c: Column) -> Column:
    return F.lower(strip(c))


def strip_upper(c: Column) -> Column:
    return F.upper(strip(c))


def pad_zip(c: Column) -> Column:
    """Left-pad a ZIP prefix with '0' to five characters; longer values stay whole."""
    return F.lpad(c, F.greatest(F.length(c), F.lit(5)), F.lit("0"))
