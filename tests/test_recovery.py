"""Interrupted writes: nothing is lost or written twice. All rows are made up for the tests."""

import datetime as dt

import pytest

from wxlake import spec
from wxlake.operators import maintenance
from wxlake.plans import ingest, lake
from wxlake.sources.fs import Files
from wxlake.streaming.commit import GroupCommitter

WHEN = dt.datetime(2021, 1, 1)
HEADER = "GHCN_DIN;a;b;c;d;e;f;g;h;i"


def row(station, country="US", year=2020):
    return (station, dt.date(year, 1, 1), 1.0, 0.0, 0.0, 0.0, 0.0, "", 0.0, 0.0, country, year, 1)


def stations(lk):
    return sorted(r.station_id for r in lk.rows().collect())


def message(offset, station):
    return (0, offset, WHEN, None, f'{{"ghcn_din": "{station}", "date": "2020-01-01", "country_code": "US"}}'.encode())


def test_unread_lines_arrive_once(spark):
    lk = lake.Lake(spark, "unread").create()
    lines, at = [], 0
    for i, text in enumerate([HEADER, *(f"L{k};2020-01-01;1;1;1;1;1;N;1,2;US" for k in range(4))]):
        lines.append(("f.csv", i, at, text))
        at += len(text) + 1
    table = lambda n: spark.createDataFrame(lines[:n], "file_name string, line_no long, byte_offset long, line string")
    progress = spark.createDataFrame([("f.csv", lines[2][2], WHEN)], "file_name string, bytes_read long, saved_at timestamp")
    lake.load_unread_lines(lk, table(5), progress)
    assert stations(lk) == ["L1", "L2", "L3"]
    lake.load_unread_lines(lk, table(5), progress)
    assert stations(lk) == ["L1", "L2", "L3"]


def test_resumed_records_survive_a_stop(spark, tmp_path, monkeypatch):
    lines, at = [], 0
    for i, text in enumerate([HEADER, *(f"L{k};2020-01-01;1;1;1;1;1;N;1,2;US" for k in range(5))]):
        lines.append(("f.csv", i, at, text))
        at += len(text) + 1
    progress = spark.createDataFrame([("f.csv", lines[2][2], WHEN)], "file_name string, bytes_read long, saved_at timestamp")

    def landed(n):
        folder = tmp_path / f"landed-{n}"
        spark.createDataFrame(lines[:n], "file_name string, line_no long, byte_offset long, line string").write.parquet(f"{folder}/raw_lines.parquet")
        progress.write.parquet(f"{folder}/ingest_progress.parquet")
        return str(folder)

    out, names = f"{tmp_path}/resumed", lambda rows: sorted(r.ghcn_din for r in rows.collect())
    # Stopped once the records are written and before the position is.
    with monkeypatch.context() as stop, pytest.raises(ZeroDivisionError):
        stop.setattr(ingest.F, "current_timestamp", lambda: 1 / 0)
        ingest.resume_file_ingest(spark, landed(4), out)
    first = landed(5)
    assert names(ingest.resume_file_ingest(spark, first, out)) == ["L1", "L2", "L3"]
    # The caller stopped before it used them; nothing is read again, and nothing is lost.
    assert names(ingest.resume_file_ingest(spark, first, out)) == []
    assert names(ingest.resume_file_ingest(spark, landed(6), out)) == ["L4"]
    assert names(ingest.resumed_records(spark, out)) == ["L1", "L2", "L3", "L4"]


def test_a_swap_cut_short_is_finished(spark, monkeypatch):
    lk = lake.Lake(spark, "swap").create()
    codes = ["US", "É", "A+B", "a/b", "Z&Z"]
    lk.committer("load").commit(spark.createDataFrame([row("old", c) for c in codes], spec.TABLE_SCHEMA), 0)
    new = spark.createDataFrame([row("new", c) for c in codes], spec.TABLE_SCHEMA)
    whole = Files.move_all

    def half(self, moves):
        whole(self, moves[: len(moves) // 2])
        raise OSError("stopped")

    monkeypatch.setattr(Files, "move_all", half)
    with pytest.raises(OSError):
        maintenance.rewrite_partitions(spark, lk.table, lk.location, [(c, 2020, 1) for c in codes], new)
    monkeypatch.undo()
    assert maintenance.finish_swaps(spark, lk.table, lk.location) == 1
    assert sorted((r.country_code, r.station_id) for r in lk.rows().collect()) == sorted((c, "new") for c in codes)
    assert maintenance.finish_swaps(spark, lk.table, lk.location) == 0


def test_no_rewrite_while_a_batch_is_uncommitted(spark):
    lk = lake.Lake(spark, "open").create()
    rows = spark.createDataFrame([row("S")], spec.TABLE_SCHEMA)
    lk.committer("b")._moves(rows, 3)
    with pytest.raises(RuntimeError, match="b-3"):
        maintenance.rewrite_partitions(spark, lk.table, lk.location, [("US", 2020, 1)], rows)
    lk.committer("b").commit(rows, 3)
    assert stations(lk) == ["S"]


def test_small_batches_share_files(spark, monkeypatch):
    lk = lake.Lake(spark, "groups").create()
    rows = lambda *names: spark.createDataFrame([row(s) for s in names], spec.TABLE_SCHEMA).coalesce(1)
    files = lambda: len(Files(spark).glob(f"{lk.location}/country_code=US/*/*/*"))
    group = GroupCommitter(lk.committer("g"), size=3)
    group(rows("A"), 0)
    group(rows("B"), 1)
    group(rows("never read"), 1)
    assert stations(lk) == []
    # Stopped while the group enters the table; a later run finishes it before it adds more.
    with monkeypatch.context() as stop, pytest.raises(ZeroDivisionError):
        stop.setattr(Files, "move_all", lambda self, moves: 1 / 0)
        group(rows("C"), 2)
    again = GroupCommitter(lk.committer("g"))
    again(rows("never read"), 2)
    again(rows("D"), 3)
    again.publish()
    again.publish()
    assert stations(lk) == ["A", "B", "C", "D"] and files() == 2
    assert again.is_committed(1) and again.is_committed(3) and not again.is_committed(4)
