"""Lenient date reading for the record date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxlake.functions.text import strip_ws

# yyyy, yyyy-m or yyyy-m-d (one- or two-digit month and day), optionally
# followed by a space or 'T' and anything.
_LENIENT_DATE = r"(?s)^([0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?)(?:[ T].*)?$"


def lenient_date(c: Column) -> Column:
    """Read date text; absent month or day is 1, impossible dates are null."""
    return F.regexp_extract(strip_ws(c), _LENIENT_DATE, 1).try_cast("date")
