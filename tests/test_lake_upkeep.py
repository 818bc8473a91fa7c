"""Jobs on a lasting lake: loads that stop half-way, kept summaries and analysts' functions. All rows are made up for the tests."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.json import decode_message
from wxlake.operators import summaries
from wxlake.operators.conform import conform
from wxlake.plans import lake, sql
from wxlake.sources.fs import Files

HEADER = "GHCN_DIN;DATE;PRCP;SNOW;TMAX;TMIN;ELEVATION;NAME;LATLON;COUNTRY"
WHEN = dt.datetime(2021, 1, 1)


def line(station, day, tmax=1.5, country="US"):
    return f"{station};{day};0.5;0;{tmax};-1;10;Hill;1,2;{country}"


def stored(station, day, tmax=1.5, country="US", prcp=0.5):
    date = day and dt.date.fromisoformat(day)
    return (station, date, tmax, -1.0, prcp, 0.0, 10.0, "Hill", 1.0, 2.0, country, date and date.year, date and date.month)


FILES = {
    "a.csv": [HEADER, line("A", "2020-01-01"), line("A", "2020-01-01"), line("B", "2020-02-01"), "bad;line", line("C", "no date")],
    "b.csv": [HEADER, line("B", "2020-02-02", 9.0), line("B", "2020-02-01"), line("D", "2020-03-01", country="CA")],
    "none.csv": ["something else"],
}
LOADED = [stored("A", "2020-01-01")] * 2 + [stored("B", "2020-02-01")] * 2 + [stored("C", None), stored("B", "2020-02-02", 9.0), stored("D", "2020-03-01", country="CA")]
STORED = [stored("A", "2020-01-01"), stored("B", "2020-02-02", 7.0), stored("E", "2020-03-05"), stored("E", "2020-03-05")]


def bag(df):
    return Counter(map(tuple, df.select(*spec.TABLE_COLUMNS).collect()))


def stopped_half_way(monkeypatch, job):
    """Run ``job`` and stop it when half of its files are in place."""
    whole = Files.move_all

    def half(self, moves):
        whole(self, moves[: len(moves) // 2])
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Files, "move_all", half)
        with pytest.raises(OSError):
            job()


def test_conformed_rows_as_written_by_hand(spark):
    schema = spec.PARSED_SCHEMA
    nothing = (None,) * 11
    full = ("S", " 2020-2-3T10", 12.3, float("nan"), None, -1.0, 5.0, None, 1.0, 2.0, "us")
    got = conform(spark.createDataFrame([nothing, full], schema)).collect()
    assert tuple(got[0]) == (None, None, 0.0, 0.0, 0.0, 0.0, 0.0, "", 0.0, 0.0, "UNKNOWN", None, None)
    assert tuple(got[1])[:5] == ("S", dt.date(2020, 2, 3), 0.0, -1.0, 12.300000190734863)
    assert math.isnan(got[1].snow) and tuple(got[1])[6:] == (5.0, "", 1.0, 2.0, "us", 2020, 2)


@pytest.mark.parametrize("sent,name", [
    ('"x"', "x"), ("3", None), ("true", None), ('{"a": 1}', None), ("[1, 2]", None), ("1e999", None), ('"NaN"', "NaN"),
    ('"{x"', "{x"), ('"[1, 2]"', "[1, 2]"), ('"{\\"a\\": 1}"', '{"a": 1}'), ("null", None), ("{}", None), ("[]", None),
])
def test_only_text_fills_a_text_field(spark, sent, name):
    value = spark.createDataFrame([(f'{{"name": {sent}, "ghcn_din": "S", "tmax": 2}}',)], "v string")
    got = value.select(decode_message(F.col("v")).alias("r")).first().r
    assert (got.name, got.ghcn_din, got.tmax) == (name, "S", 2.0)


def test_rollup_stays_within_its_errors(spark):
    rows = [stored(f"S{i % 700}", f"20{10 + i % 3}-0{1 + i % 4}-01", float("nan") if i % 9 == 0 else i % 997 / 10, ["US", "CA"][i % 5 == 0]) for i in range(6000)]
    rows += [(None, *stored("x", None, float("nan"), "XX")[1:])]
    summary = summaries.sketches(spark.createDataFrame(rows, spec.TABLE_SCHEMA))
    groups = {}
    for r in rows:
        for key in (("table", None, None), ("country", r[10], None), ("country_year", r[10], r[11])):
            groups.setdefault(key, []).append(r)
    got = {(r.scope, r.country_code, r.year): r for r in summaries.rollup(summary).collect()}
    assert set(got) == set(groups)
    for key, own in groups.items():
        stations, warm = {r[0] for r in own} - {None}, sorted(r[2] for r in own if not math.isnan(r[2]))
        assert got[key].row_count == len(own) and abs(got[key].est_stations - len(stations)) <= math.ceil(0.05 * len(stations))
        for q, value in ((0.1, got[key].p10), (0.5, got[key].p50), (0.9, got[key].p90)):
            ranks = [i + 1 for i, v in enumerate(warm) if v == value]
            assert value is None if not warm else min(abs(r - math.ceil(q * len(warm))) for r in ranks) <= 0.01 * len(warm)
