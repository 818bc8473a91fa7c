"""Nearest stations against all pairs compared. All stations are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from wxlake.operators import messages, neighbours
from wxlake.operators.reference import station_reference
from wxlake.plans import reports

SCHEMA = "station_id string, latitude double, longitude double"


def distance_km(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def check(got, places, k=5):
    """``got`` maps each station to (rank, neighbour, distance); distances less than a metre apart may stand either way."""
    assert set(got) == {s for s in places if len(places) > 1}
    for station, found in got.items():
        want = sorted((distance_km(places[station], at), other) for other, at in places.items() if other != station)[:k]
        assert [r for r, *_ in sorted(found)] == list(range(1, len(want) + 1))
        for (_, other, km), (least, _) in zip(sorted(found), want):
            assert km == pytest.approx(least, abs=2e-3) and km == pytest.approx(distance_km(places[station], places[other]), abs=1e-3)


def by_station(rows):
    out = {}
    for r in rows:
        out.setdefault(r.station_id, []).append((r.rank, r.neighbour_id, r.distance_km))
    return out


def test_neighbours_everywhere_on_the_globe(spark):
    rng = random.Random(8)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(200)]
    places += [(10.0, 180.0), (10.0, -180.0), (10.1, 179.9), (9.9, -179.9), (90.0, 5.0), (90.0, -70.0), (89.9, 100.0), (-90.0, 0.0), (0.0, 0.0)]
    named = {f"S{i:03}": p for i, p in enumerate(places + [(48.01, 11.01)] * 9)}
    stations = spark.createDataFrame([(s, *p) for s, p in named.items()], SCHEMA)
    got = by_station(neighbours.nearest(stations, stations).collect())
    check(got, named)
    same = sorted(s for s, p in named.items() if p == (48.01, 11.01))
    for s in same:
        assert [n for _, n, km in sorted(got[s])] == [x for x in same if x != s][:5]


def test_few_or_no_stations(spark):
    few = spark.createDataFrame([("a", 1.0, 1.0), ("b", -1.0, -179.0), ("c", 1.0, 1.0)], SCHEMA)
    check(by_station(neighbours.nearest(few, few).collect()), {"a": (1.0, 1.0), "b": (-1.0, -179.0), "c": (1.0, 1.0)})
    assert neighbours.nearest(few.limit(1), few.limit(1)).isEmpty()
    assert neighbours.nearest(few.limit(0), few.limit(0)).isEmpty()


def test_neighbours_of_the_stored_stations(spark, sf_dir):
    known = station_reference(spark.read.parquet(f"{sf_dir}/weather_data.parquet")).collect()
    places = {r.station_id: (r.latitude, r.longitude) for r in known if r.latitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    check(by_station(reports.station_neighbours(spark, sf_dir).collect()), places)


def test_estimates_use_others_of_the_same_day(spark, sf_dir):
    got = reports.station_day_estimates(spark, sf_dir).collect()
    known = station_reference(spark.read.parquet(f"{sf_dir}/weather_data.parquet")).collect()
    places = {r.station_id: (r.latitude, r.longitude) for r in known if r.latitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180}
    days = {}
    for r in messages.curated_station_days(spark.read.parquet(f"{sf_dir}/weather_messages.parquet")).collect():
        if r.station_id in places:
            days.setdefault(r.record_date, {})[r.station_id] = r.temperature_max
    assert len(got) == sum(map(len, days.values())) and isinstance(got[0].record_date, dt.date)
    for r in got:
        own, there = places[r.station_id], days[r.record_date]
        near = sorted((distance_km(own, places[s]), s, t) for s, t in there.items() if s != r.station_id and t is not None)[:6]
        assert r.helpers == min(5, len(near)) and r.temperature_max == there[r.station_id]
        if r.helpers and not (len(near) == 6 and near[5][0] - near[4][0] < 1e-3):
            assert r.farthest_km == pytest.approx(near[r.helpers - 1][0], abs=2e-3)
            assert r.estimated_max == pytest.approx(sum(t for *_, t in near[:5]) / r.helpers)


def test_nothing_that_grows_with_the_days_is_gathered_in_the_driver(spark, monkeypatch):
    day, plans = dt.date(2020, 1, 1), []
    rows = [(f"S{i}", i / 9, i / 7, day, float(i)) for i in range(90)]
    days = spark.createDataFrame(rows, f"{SCHEMA}, record_date date, value double")
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    whole = neighbours.staged
    monkeypatch.setattr(neighbours, "staged", lambda df, purpose: plans.append(plan(df)) or whole(df, purpose))
    found = neighbours.nearest(days, days, by=("record_date",))
    assert found.count() == 5 * 90
    assert not [p for p in [*plans, plan(found)] if "Broadcast" in p]
