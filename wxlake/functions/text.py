"""Text cleaning and the quote-aware field splitter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: the Unicode white-space
# set of Python's str.isspace (ASCII controls 9-13 and 28-31, space, NEL,
# NBSP, Ogham space, U+2000-U+200A, line/paragraph separators, narrow NBSP,
# medium math space, ideographic space).
WS = "\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\xA0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202F\u205F\u3000"
BOM = "﻿"

# One field of a ';'-separated line. A field that opens with '"' runs to the
# next lone quote ('""' inside stands for one quote) and keeps any text after
# the closing quote up to the next ';'; an unclosed quote runs to the end.
# Other fields run to the next ';'. Possessive quantifiers keep the matcher
# iterative on very long lines. Each match takes the ';' before its field, so a line
# is read with one in front.
_FIELD = r'(?s);("(?:[^"]++|"")*+(?:"[^;]*+)?|[^;"][^;]*+|)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.btrim(c, F.lit(WS))


def lstrip_ws(c: Column) -> Column:
    return F.ltrim(c, F.lit(WS))


def blank_to_null(c: Column) -> Column:
    """Trimmed text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank(c: Column) -> Column:
    return strip_ws(c) == ""


def clean_line(c: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    c = F.when(c.startswith(BOM), F.substr(c, F.lit(2))).otherwise(c)
    return F.when(c.endswith("\r"), F.left(c, F.char_length(c) - 1)).otherwise(c)


def split_fields(line: Column) -> Column:
    """Quote-aware split of a cleaned line into an array of field strings.

    Quotes around a field are removed and doubled quotes inside collapse to
    one; quotes elsewhere are literal. An empty line gives one empty field.
    Most lines have no quote at all, and these are cut at each ';'.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.concat(
                F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')),
                F.regexp_extract(f, _QUOTED, 2),
            ),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ";", -1))
