"""Lenient number parsing, single-precision rounding and coordinate pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlake.functions.text import strip_ws

# Decimal or exponent text with an optional sign; digits may be separated by
# single underscores ("1_000"). Suffixes such as "1.5f" and hex floats are
# not numbers.
_DIGITS = r"[0-9](?:_?[0-9])*"
_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
_NAN = r"(?i)^[+-]?nan$"
_POS_INF = r"(?i)^\+?inf(?:inity)?$"
_NEG_INF = r"(?i)^-inf(?:inity)?$"


def lenient_number(c: Column) -> Column:
    """Parse trimmed text as a double; text that is not a number gives null."""
    s = strip_ws(c)
    return (
        F.when(s.rlike(_NUMBER), F.replace(s, F.lit("_"), F.lit("")).try_cast("double"))
        .when(s.rlike(_NAN), F.lit(float("nan")))
        .when(s.rlike(_POS_INF), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF), F.lit(float("-inf")))
    )


def single_precision(c: Column) -> Column:
    """The nearest single-precision value, stored as double (12.3 -> 12.300000190734863)."""
    return c.cast("float").cast("double")


def coordinate_pair(c: Column) -> tuple[Column, Column]:
    """Split 'lat,lon'. Unless there are exactly two parts and both parse,
    both values are null."""
    parts = F.split(c, ",", -1)
    lat = lenient_number(F.get(parts, 0))
    lon = lenient_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)
