"""Figures kept per table partition, so that a later run reads only partitions whose files changed.

A partition's mark is a hash over its files' names, sizes and times. Each refresh writes a new set of summaries:
those of unchanged partitions as they were, and new ones for the rest. Removed partitions drop out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.operators import analytics, storage
from wxlake.operators import table as tbl
from wxlake.operators.maintenance import in_partitions, storage_listing
from wxlake.sources.fs import Files
from wxlake.sources.tables import staged

KEYS = list(spec.PARTITION_KEYS)
#: Size of the distinct-count sketches, as a power of two, and of the quantile sketches: errors of about 1 % and 0.2 %.
HLL_BITS, KLL_SIZE = 14, 2000


def _marks(spark: SparkSession, location: str) -> DataFrame:
    files = storage.with_partition(storage_listing(spark, location)).where("in_partition")
    return files.groupBy(*KEYS).agg(F.bit_xor(F.xxhash64("path", "size_bytes", "modified_at")).alias("mark"))


def _same(a: DataFrame, b: DataFrame):
    return [a[c].eqNullSafe(b[c]) for c in (*KEYS, "mark")]


def refreshed(spark: SparkSession, table: str, location: str, folder: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The current summary of every partition with rows, and whether this call had to renew it (``changed``).

    ``summarise`` turns table rows into one row per partition. Summaries lie in ``folder``; a run that was cut short
    leaves those before it in force. Run it while nothing else writes the table.
    """
    files, now = Files(spark), staged(_marks(spark, location), "marks")
    rows = tbl.table_rows(spark, table)
    finished = sorted(p.rsplit("/", 2)[1] for p in files.glob(f"{folder}/*/_SUCCESS"))
    old = spark.read.parquet(f"{folder}/{finished[-1]}").drop("changed") if finished else None
    if old is not None:
        keys = tbl.partition_keys(now.join(old, _same(now, old), "left_anti"))
        rows = rows.where(in_partitions(keys)) if keys else rows.limit(0)
    new = summarise(rows)
    named = now.toDF(*(f"of_{k}" for k in KEYS), "mark")
    new = new.join(named, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in KEYS]).drop(*(f"of_{k}" for k in KEYS)).withColumn("changed", F.lit(True))
    if old is not None:
        new = new.unionByName(old.join(now, _same(old, now), "left_semi").withColumn("changed", F.lit(False)))
    path = f"{folder}/{len(finished):09}-{uuid.uuid4().hex[:8]}"
    new.write.parquet(path)
    return spark.read.parquet(path)


def sketches(rows: DataFrame) -> DataFrame:
    """Per partition: rows, and mergeable sketches of its stations and highest temperatures."""
    warm = F.when(~F.isnan("temperature_max"), F.col("temperature_max"))
    return rows.groupBy(*KEYS).agg(
        F.count("*").alias("row_count"), F.hll_sketch_agg("station_id", HLL_BITS).alias("stations"),
        F.kll_sketch_agg_double(warm, KLL_SIZE).alias("warmest"), F.count(warm).alias("n_warmest"))


def rollup(summaries: DataFrame) -> DataFrame:
    """Estimates per country and year, per country and for the whole table, from the sketches of partitions."""
    nothing = lambda c: F.lit(None).cast(c)
    levels = F.explode(F.array(
        F.struct(F.lit("table").alias("scope"), nothing("string").alias("of_country"), nothing("int").alias("of_year")),
        F.struct(F.lit("country").alias("scope"), F.col("country_code").alias("of_country"), nothing("int").alias("of_year")),
        F.struct(F.lit("country_year").alias("scope"), F.col("country_code").alias("of_country"), F.col("year").alias("of_year")),
    )).alias("level")
    merged = summaries.select(levels, "row_count", "stations", "warmest", "n_warmest").groupBy("level").agg(
        F.sum("row_count").alias("row_count"), F.hll_union_agg("stations").alias("stations"),
        F.kll_merge_agg_double(F.when(F.col("n_warmest") > 0, F.col("warmest"))).alias("warmest"), F.sum("n_warmest").alias("n"))
    quantile = lambda q: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("warmest", F.lit(q)))
    return merged.select(
        "level.scope", F.col("level.of_country").alias("country_code"), F.col("level.of_year").alias("year"), "row_count",
        F.hll_sketch_estimate("stations").alias("est_stations"), quantile(0.1).alias("p10"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90"))


def country_report(rows: DataFrame) -> DataFrame:
    """Per partition: observations, stations, highest temperature and total precipitation."""
    finite = F.col("precipitation").isNotNull() & ~F.isnan("precipitation") & (F.abs("precipitation") != float("inf"))
    known = rows.withColumn("precipitation", F.when(finite, F.col("precipitation")).otherwise(0.0))
    stations = rows.groupBy(*KEYS).agg(F.count_distinct("station_id").alias("stations")).withColumnsRenamed({k: f"of_{k}" for k in KEYS})
    return analytics.monthly_country_summary(known).join(stations, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in KEYS]).select(
        *KEYS, "observations", "stations", "highest_temperature", "total_precipitation")
