"""Stations that stop sending.

Time is cut into stretches as long as the silence to watch for. The first and last
message of a station in each stretch tell all its silences, since messages within
one stretch are never too far apart. These times merge by minimum and maximum, so
neither the order of messages nor a batch that runs twice changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxlake.operators import messages as msg
from wxlake.sources.fs import Files

HOUR = 3_600_000_000
SEEN_DDL = "station_id STRING, stretch BIGINT, first TIMESTAMP, last TIMESTAMP"
ALERT_DDL = "station_id STRING, last_seen TIMESTAMP, back_at TIMESTAMP"


def sightings(messages: DataFrame, hours: int) -> DataFrame:
    """First and last message of each station in each stretch of time. Messages of no station show how late it is."""
    stretch = F.unix_micros(F.window("msg_timestamp", f"{hours} hours")["start"])
    return msg.decoded(messages).groupBy(F.col("ghcn_din").alias("station_id"), stretch.alias("stretch")).agg(
        F.min("msg_timestamp").alias("first"), F.max("msg_timestamp").alias("last")
    )


def silences(seen: DataFrame, hours: int) -> DataFrame:
    """Each silence of over ``hours``: station, its last message before and the first one after, null while it lasts."""
    newest = seen.agg(F.max(F.unix_micros("last"))).first()[0]
    merged = seen.where("station_id IS NOT NULL").groupBy("station_id", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    after = F.lead("first").over(Window.partitionBy("station_id").orderBy("stretch"))
    until = F.coalesce(F.unix_micros("back_at"), F.lit(newest).cast("long"))
    return merged.select("station_id", F.col("last").alias("last_seen"), after.alias("back_at")).where(
        until - F.unix_micros("last_seen") > hours * HOUR
    )


def seen_so_far(spark: SparkSession, folder: str) -> DataFrame:
    return _rows(spark, f"{folder}/seen", SEEN_DDL)


def alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts raised so far, as they were then: ``back_at`` is null if the station was still silent."""
    return _rows(spark, f"{folder}/alerts", ALERT_DDL).where("station_id IS NOT NULL")


def _rows(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(path) if Files(spark).glob(f"{path}/part-*") else spark.createDataFrame([], ddl)


def watch(messages: DataFrame, folder: str, checkpoint: str, hours: int = 48, processing_time: str | None = None):
    """Stream ``messages`` and add one alert to ``folder`` for each silence, as soon as later messages show it.

    A batch reads only stretches in which a silence can be new. Where messages come
    late by more than ``hours``, an alert may prove wrong; ``silences`` of all that
    was seen does not. Without ``processing_time`` the query ends with the messages.
    """

    def check(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sightings(batch, hours).write.mode("append").parquet(f"{folder}/seen")
        oldest = batch.agg(F.min(F.unix_micros("msg_timestamp"))).first()[0]
        if oldest is None:
            return
        # A row without a station notes up to when all alerts were raised.
        raised = _rows(spark, f"{folder}/alerts", ALERT_DDL)
        checked = raised.where("station_id IS NULL").agg(F.max(F.unix_micros("last_seen"))).first()[0]
        since = min(oldest, oldest if checked is None else checked - hours * HOUR) - hours * HOUR
        recent = seen_so_far(spark, folder).where(F.col("stretch") >= since)
        new = silences(recent, hours).join(raised, ["station_id", "last_seen"], "left_anti")
        until = recent.agg(F.lit(None).cast("string").alias("station_id"), F.max("last").alias("last_seen"), F.lit(None).cast("timestamp").alias("back_at"))
        # One file, so that the note never appears without the alerts.
        new.select(*until.columns).unionByName(until).coalesce(1).write.mode("append").parquet(f"{folder}/alerts")

    writer = messages.writeStream.foreachBatch(check).option("checkpointLocation", checkpoint)
    query = (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
    if processing_time is None:
        query.awaitTermination()
    return query
