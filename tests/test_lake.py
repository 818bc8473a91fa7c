import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck, rows_of
from wxlake import spec
from wxlake.operators import messages, stats
from wxlake.operators.conform import conform
from wxlake.plans import lake, landing


def multiset(df):
    return Counter(rows_of([r.asDict() for r in df.collect()], df.columns))


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_backfill_table_equals_stream_of_its_messages(spark, sf):
    direct = lake.backfill_to_table(spark, sf)
    published = lake.backfill_to_messages(spark, sf)
    from wxlake.functions.json import encode_record
    msgs = published.select(
        F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        F.encode(encode_record({k: F.col(k) for k in spec.MESSAGE_FIELDS}), "UTF-8").alias("value"),
    )
    via_stream = conform(messages.decoded(msgs))
    assert multiset(direct) == multiset(via_stream)


def test_stream_to_table_equals_decoded_topic_and_cap_changes_nothing(spark, sf):
    topic = spark.read.parquet(os.path.join(sf, "weather_messages.parquet"))
    want = multiset(conform(messages.decoded(topic)))
    assert multiset(lake.stream_to_table(spark, sf)) == want
    assert multiset(lake.stream_with_intake_cap(spark, sf, max_messages=1_000)) == want


def test_restart_writes_exactly_the_undone_messages(spark, sf):
    topic = spark.read.parquet(os.path.join(sf, "weather_messages.parquet"))
    batches = spark.read.parquet(os.path.join(sf, "stream_batches.parquet"))
    done = messages.batch_members(topic.select(*messages.MSG_KEYS), batches.where("committed"))
    done_rows = conform(messages.decoded(topic.join(done.select(*messages.MSG_KEYS), list(messages.MSG_KEYS), "left_semi")))
    restarted = lake.restart_stream_from_checkpoint(spark, sf)
    assert multiset(done_rows.unionByName(restarted)) == multiset(conform(messages.decoded(topic)))


def test_commit_is_idempotent(spark, sf):
    lk = lake.Lake(spark, "idempotent").create()
    rows = spark.read.parquet(os.path.join(sf, "weather_data.parquet")).select(*spec.TABLE_COLUMNS).limit(200)
    rows = rows.cache()
    c = lk.committer("t")
    # A crash after staging: the finished attempt is reused, nothing doubles.
    c._stage(rows, 7)
    assert c.commit(rows, 7) is True
    assert c.commit(rows, 7) is False
    assert multiset(lk.rows()) == multiset(rows)


def test_sketches_stay_within_bounds(spark, sf):
    w = spark.read.parquet(os.path.join(sf, "weather_data.parquet"))
    exact = {tuple(r[:3]): r[3] for r in w.groupBy(*spec.PARTITION_KEYS).agg(F.count_distinct("station_id")).collect()}
    for r in stats.approx_distinct_stations(w).collect():
        e = exact[tuple(r[:3])]
        assert abs(r.est_stations - e) <= math.ceil(0.05 * e)
    prof = {r.column_name: r.distinct_count for r in stats.column_profile(w).collect()}
    for r in stats.estimated_profile(w).collect():
        assert abs(r.est_distinct - prof[r.column_name]) <= math.ceil(0.05 * prof[r.column_name])
    counts = {r.station_id: r["count"] for r in w.where("station_id IS NOT NULL").groupBy("station_id").count().collect()}
    n = sum(counts.values())
    hh = {r.station_id: r.est_rows for r in stats.heavy_hitter_stations(w).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert abs(hh[s] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert s not in hh


def test_quantiles_within_rank_error(spark, sf):
    w = spark.read.parquet(os.path.join(sf, "weather_data.parquet"))
    groups = {}
    for r in w.where(~F.isnan("temperature_max")).select(*spec.PARTITION_KEYS, "temperature_max").collect():
        groups.setdefault(tuple(r[:3]), []).append(r.temperature_max)
    for r in stats.approx_tmax_quantiles(w).collect():
        vals = sorted(groups[tuple(r[:3])])
        n = len(vals)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * n + 1e-9


def test_landing_reports_match_sql(spark, sf):
    con = duck(sf)
    got = multiset(landing.land_files(spark, sf))
    sql = """SELECT m.file_name,
               CASE WHEN s.file_name IS NULL THEN 'missing' WHEN o.object_name IS NOT NULL THEN 'landed' ELSE 'new' END AS status,
               s.size_bytes AS source_size
             FROM landing_manifest m LEFT JOIN source_files s USING (file_name)
             LEFT JOIN landed_objects o ON o.object_name = m.file_name"""
    cur = con.execute(sql)
    want = Counter(rows_of([dict(zip(["file_name", "status", "source_size"], r)) for r in cur.fetchall()],
                           ["file_name", "status", "source_size"]))
    assert got == want
