"""Station history, repairs, merges and partition reports against plain-Python statements of their rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.helpers import norm
from wxlake import spec
from wxlake.operators import reference


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def weather(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "weather_data.parquet")).cache()


@pytest.fixture(scope="module")
def stored(weather):
    return weather.select(*spec.TABLE_COLUMNS).collect()


def key(v):
    """NaN is the greatest number and equal to itself."""
    return tuple((math.isnan(x), 0.0 if math.isnan(x) else x) if isinstance(x, float) else x for x in v)


def winner(values):
    counts = Counter(map(key, values))
    return min(counts, key=lambda v: (-counts[v], v)) if counts else None


def attributes(rows):
    return [
        winner((r.name,) for r in rows if r['name']),
        winner((r.latitude, r.longitude) for r in rows if (r.latitude, r.longitude) != (0.0, 0.0)),
        winner((r.elevation,) for r in rows if r.elevation != 0.0 and not math.isnan(r.elevation)),
        winner((r.country_code,) for r in rows if r.country_code != "UNKNOWN"),
    ]


def of_row(r):
    return [
        None if r["name"] is None else (r["name"],),
        None if r.latitude is None else key((r.latitude, r.longitude)),
        None if r.elevation is None else key((r.elevation,)),
        None if r.country_code is None else (r.country_code,),
    ]


def test_station_reference_takes_the_most_frequent_values(weather, stored):
    by_station = defaultdict(list)
    for r in stored:
        if r.station_id is not None:
            by_station[r.station_id].append(r)
    got = reference.station_reference(weather).collect()
    assert {r.station_id for r in got} == set(by_station) and len(got) == len(by_station)
    for r in got:
        rows = by_station[r.station_id]
        dates = [x.record_date for x in rows if x.record_date]
        assert of_row(r) == attributes(rows)
        assert (r.first_date, r.last_date) == (min(dates, default=None), max(dates, default=None))


def test_station_history_has_a_version_for_each_change(weather, stored):
    days = defaultdict(lambda: defaultdict(list))
    for r in stored:
        if r.station_id is not None and r.record_date is not None:
            days[r.station_id][r.record_date].append(r)
    want = {}
    for station, by_day in days.items():
        order = sorted(by_day)
        own = [attributes(by_day[d]) for d in order]
        before = None
        for i, day in enumerate(order):
            now = []
            for a in range(4):
                known = [own[j][a] for j in [*range(i, -1, -1), *range(i + 1, len(order))] if own[j][a] is not None]
                now.append(known[0] if known else None)
            if now != before:
                want[station, day] = now
            before = now
    got = {(r.station_id, r.valid_from): r for r in reference.station_history(weather).collect()}
    assert {k: of_row(r) for k, r in got.items()} == want
    for (station, start), r in got.items():
        later = [d for s, d in want if s == station and d > start]
        assert r.valid_to == (min(later) - dt.timedelta(days=1) if later else None)
