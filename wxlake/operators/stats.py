"""Column profiles and cheap estimates over the observation table.

The exact profile is one aggregation pass (partial aggregation on every
task, then a merge). Distinct counts are exact in ``column_profile`` and
HyperLogLog++ estimates in ``estimated_profile``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxlake import spec

# Relative standard deviation of the HyperLogLog++ sketches; 1% keeps every
# estimate well inside a 5% error budget.
SKETCH_RSD = 0.01


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _profile(df: DataFrame, columns, distinct, keys=()) -> DataFrame:
    """Per ``keys`` and column: rows, nulls, distinct values, least and greatest value, all in one aggregation."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count("*").alias("row_count")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nulls{i}"), distinct(c).alias(f"distinct{i}"),
            F.min(c).alias(f"least{i}"), F.max(c).alias(f"greatest{i}"),
        ]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col("row_count"),
            F.col(f"nulls{i}").alias("null_count"), F.col(f"distinct{i}").alias("distinct_count"),
            _as_text(F.col(f"least{i}"), types[c]).alias("min_value"), _as_text(F.col(f"greatest{i}"), types[c]).alias("max_value"),
        )
        for i, c in enumerate(columns)
    ]
    return df.groupBy(*keys).agg(*aggs).select(*keys, F.explode(F.array(*rows)).alias("r")).select(*keys, "r.*")


def column_profile(weather: DataFrame, columns=spec.TABLE_COLUMNS) -> DataFrame:
    """Exact rows, nulls, distinct values, least and greatest value per column."""
    return _profile(weather, columns, F.count_distinct)


def partition_profile(weather: DataFrame) -> DataFrame:
    """The profile of each partition's data columns."""
    return _profile(weather, spec.DATA_COLUMNS, F.count_distinct, spec.PARTITION_KEYS)


def estimated_profile(weather: DataFrame, columns=spec.TABLE_COLUMNS) -> DataFrame:
    """As ``column_profile`` with sketched distinct counts (est_distinct)."""
    out = _profile(weather, columns, lambda c: F.approx_count_distinct(c, SKETCH_RSD))
    return out.withColumnRenamed("distinct_count", "est_distinct")


def approx_distinct_stations(weather: DataFrame) -> DataFrame:
    return weather.groupBy(*spec.PARTITION_KEYS).agg(
        F.approx_count_distinct("station_id", SKETCH_RSD).alias("est_stations")
    )


def approx_tmax_quantiles(weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p10, p50 and p90 of temperature_max per partition; rank error at most
    n / accuracy."""
    q = F.percentile_approx("temperature_max", [0.1, 0.5, 0.9], accuracy)
    return (
        weather.where(~F.isnan("temperature_max"))
        .groupBy(*spec.PARTITION_KEYS)
        .agg(q.alias("q"))
        .select(*spec.PARTITION_KEYS, F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))
    )


def heavy_hitter_stations(weather: DataFrame, share: float = 0.01) -> DataFrame:
    """Stations holding at least ``share`` of the rows with a station id.

    Per-station counts come from one partially aggregated shuffle whose size
    is the number of stations, not rows; the counts reported are exact, so
    they satisfy any estimate tolerance.
    """
    rows = weather.where(F.col("station_id").isNotNull()).select("station_id")
    counts = rows.groupBy("station_id").agg(F.count("*").alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)
