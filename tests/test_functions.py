import json
import math
import time

import pytest
from pyspark.sql import functions as F

from tests import brute
from wxlake.functions import coordinate_pair, lenient_date, lenient_number, single_precision, split_fields
from wxlake.functions.text import strip_ws
from wxlake.functions.json import decode_message, encode_record, is_json_object
from wxlake import spec

# Lines made up for the test, covering quoting and blank cases.
LINES = [
    "", ";", "a", "a;", ";a", "a;;b", '"x;y";z', '"ab"cd;e', '"a""b";c', '"unclosed;rest', '"ab""',
    'mid"quote;x', '""', '"";""', "  padded ; x ", "﻿A;B", "a;b\r", '"q"', "x" * 20000 + ";y",
    '"' + "z" * 5000 + '";1', '"abc;', 'a;"b;', '"";"x;;',
]


def test_split_matches_brute_force(spark):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "i int, line string")
    from wxlake.functions.text import clean_line
    got = {r.i: list(r.f) for r in df.select("i", split_fields(clean_line(F.col("line"))).alias("f")).collect()}
    for i, line in enumerate(LINES):
        assert got[i] == brute.split(brute.clean(line)), line[:40]


def test_trimming_takes_one_pass_over_long_blanks(spark):
    # Text made up for the test.
    text = "a" + " " * 400_000 + "b"
    df = spark.createDataFrame([(f" \u3000{text}\x85\t",)], "s string")
    began = time.monotonic()
    assert df.select(strip_ws(F.col("s")).alias("s")).first().s == text
    assert time.monotonic() - began < 20


NUMBERS = ["1", " 12.5 ", "-3", "+4.", ".5", "1e3", "2.5e1", "1_000", "1__0", "_1", "1.5f", "0x1p3", "n/a", "1,5",
           "--", "nan", "NaN", "-inf", "Infinity", "infinity", "INF", "", "  ", "-9999", "1e1_0", "1.", "e5", " 12 "]


def test_lenient_number_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in NUMBERS], "s string")
    got = dict(df.select("s", lenient_number(F.col("s")).alias("v")).collect())
    for s in NUMBERS:
        assert brute.same_float(got[s], brute.number(s)), s


def test_single_precision(spark):
    v = spark.range(1).select(single_precision(F.lit(12.3)).alias("v")).first().v
    assert v == 12.300000190734863


def test_coordinates(spark):
    cases = ["1.5, -2.5", "1.5", "1.5,", "1.5,x", "1,2,3", None, "12.5,x"]
    df = spark.createDataFrame([(c,) for c in cases], "c string")
    lat, lon = coordinate_pair(F.col("c"))
    got = {r.c: (r.a, r.b) for r in df.select("c", lat.alias("a"), lon.alias("b")).collect()}
    assert got["1.5, -2.5"] == (1.5, -2.5)
    for c in cases[1:]:
        assert got[c] == (None, None)


def test_lenient_date(spark):
    cases = {"2017-02-30": None, "2017-3": "2017-03-01", "2017": "2017-01-01", "2017-03-01T10:00": "2017-03-01",
             "2017-3-1 x": "2017-03-01", "2017/03/01": None, "01.03.2017": None, " 2016-02-29 ": "2016-02-29",
             "2017-3 10:00": "2017-03-01", "2017 x": "2017-01-01", "bad-date": None, "2017-": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: (r.d.isoformat() if r.d else None) for r in df.select("s", lenient_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_json_round_trip_keeps_nulls_and_non_finite(spark):
    rows = [("A", "2020-01-01", 1.5, None, float("nan"), float("inf"), -0.5, "n;a\"me", 1.0, 2.0, "US")]
    df = spark.createDataFrame(rows, spec.PARSED_SCHEMA)
    enc = df.select(encode_record({k: F.col(k) for k in spec.MESSAGE_FIELDS}).alias("v"))
    text = enc.first().v
    obj = json.loads(text)
    assert set(obj) == set(spec.MESSAGE_FIELDS) and obj["snow"] is None
    assert math.isnan(obj["tmax"]) and obj["tmin"] == math.inf
    back = enc.select(F.from_json("v", spec.PARSED_SCHEMA).alias("r")).select("r.*").first()
    assert back.name == 'n;a"me' and back.prcp == 1.5 and math.isnan(back.tmax)


def test_decode_flags_non_objects_and_wrong_types(spark):
    # Messages made up for the test.
    vals = ['{"ghcn_din": "A", "prcp": "1.5", "tmax": NaN, "extra": 1}', "[1, 2]", "plain", "", None,
            '{"ghcn_din": 12, "name": "x"}', '{"date": "2020-01-01"', '{"ghcn_din": "A"} x',
            '{"ghcn_din": "A"} {"ghcn_din": "B"}', "{'ghcn_din': 'A'}", '{"ghcn_din": "A"}]', '{"name": true, "ghcn_din": "A"}']
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = df.select("v", decode_message(F.col("v")).alias("r"), is_json_object(F.col("v")).alias("ok")).collect()
    by = {r.v: r for r in out}
    first = by[vals[0]]
    assert first.ok and first.r.ghcn_din == "A" and first.r.prcp is None and math.isnan(first.r.tmax)
    truth = by[vals[-1]]
    assert truth.ok and truth.r.name is None and truth.r.ghcn_din == "A"
    for v in vals[1:5] + vals[6:-1]:
        assert not by[v].ok and by[v].r.ghcn_din is None
    assert by[vals[5]].ok and by[vals[5]].r.ghcn_din is None and by[vals[5]].r.name == "x"
