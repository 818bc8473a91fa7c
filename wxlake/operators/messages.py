"""Reports over the message topic and the stream's batch log.

Messages are identified by (msg_partition, msg_offset). A batch-log row
covers offsets [start_offset, end_offset) of one topic partition. Matching
messages to batches is a range join; it is run as an equi-join on
(partition, offset bucket) followed by the range test, so no task ever sees
a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.dates import lenient_date
from wxlake.functions.json import decode_message, is_json_object
from wxlake.operators.conform import conform

MSG_KEYS = ("msg_partition", "msg_offset")
# Offsets per bucket of the batch range join.
OFFSET_BUCKET = 1 << 16


def decoded(messages: DataFrame, keep: tuple = ()) -> DataFrame:
    """Message coordinates, columns to keep, the 11 decoded fields and the malformed flag."""
    text = F.col("value").cast("string")
    return messages.select(
        *MSG_KEYS, "msg_timestamp", *keep,
        decode_message(F.col("value")).alias("r"),
        (F.col("value").isNull() | ~is_json_object(text)).alias("malformed"),
    ).select(*MSG_KEYS, "msg_timestamp", *keep, "r.*", "malformed")


def decode_messages(messages: DataFrame) -> DataFrame:
    return decoded(messages).drop("msg_timestamp")


def conformed(messages: DataFrame, keep=MSG_KEYS + ("msg_timestamp",)) -> DataFrame:
    """Table rows of the messages, with message coordinates kept in front."""
    return conform(decoded(messages), keep=tuple(keep) + ("malformed",))


def value_text():
    return F.make_valid_utf8(F.col("value").cast("string"))


def quarantined(messages: DataFrame) -> DataFrame:
    """Messages that are not one JSON object, as they arrived."""
    bad = F.col("value").isNull() | ~is_json_object(F.col("value").cast("string"))
    return messages.where(bad).select(
        *MSG_KEYS, "msg_timestamp",
        value_text().alias("value_text"),
        F.octet_length("value").cast("int").alias("byte_length"),
    )


def field_null_rates(messages: DataFrame) -> DataFrame:
    """Per message field: decodable messages, null values and NaN values."""
    d = decoded(messages).where(~F.col("malformed"))
    aggs = [F.count("*").alias("messages")]
    for k in spec.MESSAGE_FIELDS:
        aggs.append(F.count_if(F.col(k).isNull()).alias(f"null_{k}"))
        nan = F.isnan(k) if k in spec.MESSAGE_NUMBER_FIELDS else F.lit(False)
        aggs.append(F.count_if(nan).alias(f"nan_{k}"))
    one = d.agg(*aggs)
    rows = [
        F.struct(F.lit(k).alias("field"), F.col("messages"), F.col(f"null_{k}").alias("nulls"), F.col(f"nan_{k}").alias("nans"))
        for k in spec.MESSAGE_FIELDS
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_values(messages: DataFrame) -> DataFrame:
    """Values sent more than once, with the first copy and the copy count."""
    first = F.min(F.struct("msg_timestamp", "msg_partition", "msg_offset"))
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count("*").alias("copies"), first.alias("f"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("f.msg_partition").alias("first_partition"),
            F.col("f.msg_offset").alias("first_offset"),
            "copies",
            value_text().alias("value_text"),
        )
    )


def curated_station_days(messages: DataFrame) -> DataFrame:
    """Per station and day, the number of different readings and the mean of each measurement.

    Messages with the same fields are one reading. Missing and non-finite values
    don't enter a mean, and a mean of nothing is null.
    """
    readings = decoded(messages).where("NOT malformed").select(*spec.MESSAGE_FIELDS).distinct()
    mean = lambda c: F.avg(F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c).cast("double")))
    days = readings.withColumn("record_date", lenient_date(F.col("date"))).where("ghcn_din IS NOT NULL AND record_date IS NOT NULL")
    return days.groupBy(F.col("ghcn_din").alias("station_id"), "record_date").agg(
        F.count("*").alias("readings"), *(mean(c).alias(spec.RENAMES.get(c, c)) for c in ("tmax", "tmin", "prcp", "snow"))
    )


def batch_members(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Messages joined to the batch-log row whose range holds their offset."""
    b = batches.where(F.col("end_offset") > F.col("start_offset")).withColumn(
        "bucket",
        F.explode(F.sequence(
            F.floor(F.col("start_offset") / OFFSET_BUCKET),
            F.floor((F.col("end_offset") - 1) / OFFSET_BUCKET),
        )),
    )
    m = messages.withColumn("bucket", F.floor(F.col("msg_offset") / OFFSET_BUCKET))
    return m.join(b.select("msg_partition", "bucket", "batch_id", "start_offset", "end_offset", "committed"),
                  ["msg_partition", "bucket"]).where(
        (F.col("msg_offset") >= F.col("start_offset")) & (F.col("msg_offset") < F.col("end_offset"))
    ).drop("bucket", "start_offset", "end_offset")


def pending_messages(messages: DataFrame, batches: DataFrame) -> DataFrame:
    """Messages not covered by a committed batch (to be written on restart)."""
    done = batch_members(messages.select(*MSG_KEYS), batches.where("committed")).select(*MSG_KEYS)
    return messages.join(done, list(MSG_KEYS), "left_anti")


def stream_backlog(messages: DataFrame, batches: DataFrame) -> DataFrame:
    committed = batches.where("committed").groupBy("msg_partition").agg(F.max("end_offset").alias("committed_offset"))
    latest = messages.groupBy("msg_partition").agg((F.max("msg_offset") + 1).alias("latest_offset"))
    pending = pending_messages(messages.select(*MSG_KEYS), batches).groupBy("msg_partition").agg(
        F.count("*").alias("pending")
    )
    parts = messages.select("msg_partition").union(batches.select("msg_partition")).distinct()
    return (
        parts.join(committed, "msg_partition", "left")
        .join(latest, "msg_partition", "left")
        .join(pending, "msg_partition", "left")
        .select("msg_partition", "committed_offset", "latest_offset",
                F.coalesce("pending", F.lit(0)).cast("long").alias("pending"))
    )


def batch_partition_keys(messages: DataFrame, batches: DataFrame) -> DataFrame:
    rows = batch_members(conformed(messages), batches)
    return rows.groupBy("batch_id", *spec.PARTITION_KEYS).agg(F.count("*").alias("rows"))


def stream_batch_metrics(messages: DataFrame, batches: DataFrame) -> DataFrame:
    rows = batch_members(conformed(messages), batches)
    per_batch = rows.groupBy("batch_id").agg(
        F.count("*").alias("messages"),
        F.count_if("malformed").alias("malformed"),
        F.count_if(F.col("record_date").isNull()).alias("null_dates"),
        F.count_distinct(F.struct(*spec.PARTITION_KEYS)).alias("partitions"),
        F.min("msg_timestamp").alias("min_timestamp"),
        F.max("msg_timestamp").alias("max_timestamp"),
    )
    flags = batches.groupBy("batch_id").agg(F.bool_and("committed").alias("committed"))
    return flags.join(per_batch, "batch_id", "left").select(
        "batch_id", "committed",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("messages", "malformed", "null_dates", "partitions")],
        "min_timestamp", "max_timestamp",
    )


def late_arrivals(messages: DataFrame, max_days: int = 31, block: int = 1 << 16) -> DataFrame:
    """Messages dated more than ``max_days`` before the latest date already
    seen on their topic partition.

    The running maximum is a blocked scan: each offset block computes its
    own running maximum in parallel, a small per-partition pass carries the
    maximum of all earlier blocks in, and the two are combined.
    """
    rows = conformed(messages, keep=MSG_KEYS).select(*MSG_KEYS, "record_date").withColumn(
        "blk", F.floor(F.col("msg_offset") / block)
    )
    in_blk = Window.partitionBy("msg_partition", "blk").orderBy("msg_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("seen_in_blk", F.max("record_date").over(in_blk))
    blocks = rows.groupBy("msg_partition", "blk").agg(F.max("record_date").alias("blk_max"))
    over_blocks = Window.partitionBy("msg_partition").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("msg_partition", "blk", F.max("blk_max").over(over_blocks).alias("carried"))
    latest = F.greatest("seen_in_blk", "carried")
    return (
        local.join(carried, ["msg_partition", "blk"])
        .where(F.col("record_date").isNotNull())
        .select(*MSG_KEYS, "record_date", latest.alias("latest_seen"))
        .withColumn("lateness_days", F.date_diff("latest_seen", "record_date").cast("int"))
        .where(F.col("lateness_days") > max_days)
    )


def partition_row_counts(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*spec.PARTITION_KEYS).agg(F.count("*").alias(name))


def table_vs_stream_audit(weather: DataFrame, messages: DataFrame) -> DataFrame:
    t = partition_row_counts(weather, "table_rows")
    s = partition_row_counts(conformed(messages), "stream_rows")
    cond = [t[k].eqNullSafe(s[k]) for k in spec.PARTITION_KEYS]
    j = t.join(s, cond, "full")
    return j.select(
        *[F.coalesce(t[k], s[k]).alias(k) for k in spec.PARTITION_KEYS],
        F.coalesce(t["table_rows"], F.lit(0)).alias("table_rows"),
        F.coalesce(s["stream_rows"], F.lit(0)).alias("stream_rows"),
    ).withColumn("difference", F.col("table_rows") - F.col("stream_rows"))
