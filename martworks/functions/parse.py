"""Lenient parsing of landed text into numbers and zone-less timestamps.

Anything that does not have the expected shape becomes null instead of
failing the job, so one bad cell never stops a table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.text import strip, strip_sql

# A decimal number: optional sign, digits with at most one point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# yyyy-MM-dd, optionally followed by a space or 'T' and HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"


# Integers are read as decimals, since a double holds only those up to 2 ** 53.
EXACT = "decimal(38,18)"


def parse_double(c: Column) -> Column:
    """Text to double; null unless the trimmed text is a plain finite number."""
    t = strip(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(d) != F.lit(float("inf")), d)


def parse_integer(c: Column) -> Column:
    """Text to bigint; '2.0' is 2, fractional or out-of-range values are null."""
    t = strip(c)
    d = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(EXACT))
    return F.when(F.floor(d) == d, d.try_cast("bigint"))


def parse_timestamp(c: Column) -> Column:
    """Text to timestamp_ntz; null unless it names a real calendar time.

    The cast to timestamp_ntz never consults the session time zone, so a
    wall-clock time inside a daylight-saving gap is kept as written.
    """
    t = strip(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def parse_columns(
    df: DataFrame,
    doubles: Sequence[str] = (),
    integers: Sequence[str] = (),
    timestamps: Sequence[str] = (),
) -> DataFrame:
    """Type several text columns in place, with the same rules as the single-column parsers.

    The work is split into two projections (strip and parse, then range
    check) so each stripped text and parsed number is computed once per row
    instead of being repeated inside every expression that reads it. The
    expressions are written as SQL text, so a wide table is typed with one
    parse per column rather than one driver round trip per operator.
    """
    numbers = [*doubles, *integers]
    number_re = NUMBER_PATTERN.replace("\\", "\\\\")
    stamp_re = TIMESTAMP_PATTERN.replace("\\", "\\\\")
    parsed = {}
    for c in numbers:
        t = strip_sql(f"`{c}`")
        number = "DOUBLE" if c in doubles else EXACT
        parsed[c] = F.expr(f"CASE WHEN {t} RLIKE '{number_re}' THEN try_cast({t} AS {number}) END")
    for c in timestamps:
        t = strip_sql(f"`{c}`")
        parsed[c] = F.expr(f"CASE WHEN {t} RLIKE '{stamp_re}' THEN try_cast({t} AS TIMESTAMP_NTZ) END")
    df = df.withColumns(parsed)
    checked = {c: F.expr(f"CASE WHEN abs(`{c}`) != double('inf') THEN `{c}` END") for c in doubles}
    checked.update({c: F.expr(f"CASE WHEN floor(`{c}`) = `{c}` THEN try_cast(`{c}` AS BIGINT) END") for c in integers})
    return df.withColumns(checked)
