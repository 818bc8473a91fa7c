"""Compaction to a target size: same rows, well-sized files, settled after one run. All rows are made up for the tests."""

import datetime as dt
import random

from wxlake import spec
from wxlake.operators import maintenance
from wxlake.plans.lake import Lake
from wxlake.sources.fs import Files

TARGET = 40_000


def test_capped_runs_do_not_list_the_whole_table_each_time(spark, monkeypatch):
    lake = Lake(spark, "runs").create()
    months = [("US", 2020, m) for m in range(1, 5)]
    for i in range(3):
        rows = [r for key in months for r in made_up_rows(*key, 2)]
        lake.committer("load").commit(spark.createDataFrame(rows, spec.TABLE_SCHEMA), i)
    listings, whole = [], maintenance.storage_listing
    monkeypatch.setattr(maintenance, "storage_listing", lambda *a: listings.append(a) or whole(*a))
    got = maintenance.compact_until_settled(spark, lake.table, lake.location, threshold=2, cap=1).collect()
    assert sorted(tuple(r) for r in got) == [(*key, i, 3, 6) for i, key in enumerate(months, 1)]
    assert len(listings) == 2 and lake.rows().count() == 24


def test_old_files_leave_a_partition_together(spark, monkeypatch):
    lake = Lake(spark, "together").create()
    for i in range(4):
        lake.committer("load").commit(spark.createDataFrame(made_up_rows("US", 2020, 1, 3) + made_up_rows("CA", 2020, 1, 1 + i), spec.TABLE_SCHEMA), i)
    before, moves, whole = sorted(map(str, lake.rows().collect())), [], Files.move_all
    monkeypatch.setattr(Files, "move_all", lambda self, listed: moves.extend(listed) or whole(self, listed))
    got = maintenance.compact(spark, lake.table, lake.location, threshold=3).collect()
    assert sorted(tuple(r) for r in got) == [("CA", 2020, 1, 4, 1, 10), ("US", 2020, 1, 4, 1, 12)]
    assert len(moves) == 4 and sorted(map(str, lake.rows().collect())) == before


def made_up_rows(country, year, month, n):
    rng = random.Random(n)
    day = None if year is None else dt.date(year, month, 1)
    return [(f"S{rng.randrange(10**9)}", day, rng.random(), rng.random(), rng.random(), 0.0, 1.0, "same", rng.random(), 2.0, country, year, month)
            for _ in range(n)]
