"""Analysts' SQL over the registered observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake import spec
from wxlake.plans.lake import Lake

# Default question: observations, highest temperature and total
# precipitation per country and month.
DEFAULT_QUERY = """
SELECT country_code, year, month, count(*) AS observations,
       max(temperature_max) AS highest_temperature,
       CAST(sum(try_cast(round(precipitation, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_precipitation
FROM weather_data
GROUP BY country_code, year, month
"""


#: A function for analysts: one station's rows between two days, each open if null.
STATION_HISTORY = """
CREATE OR REPLACE FUNCTION {database}.station_history(station STRING, first_day DATE DEFAULT NULL, last_day DATE DEFAULT NULL)
RETURNS TABLE({ddl})
RETURN SELECT {columns} FROM {table}
WHERE station_id = station_history.station
  AND (station_history.first_day IS NULL OR record_date >= station_history.first_day)
  AND (station_history.last_day IS NULL OR record_date <= station_history.last_day)
"""


def registered_observations(spark: SparkSession, data_dir: str) -> Lake:
    """A lake whose table is the stored observations themselves, without a copy."""
    lake = Lake(spark, "sql")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_database(lake)}")
    spark.catalog.createTable(lake.table, f"{data_dir.rstrip('/')}/weather_data.parquet", "parquet")
    return lake


def adhoc_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, args: dict | None = None, lake: Lake | None = None) -> DataFrame:
    """Run analysts' SQL in Spark's dialect on the registered table, which they call ``weather_data``.

    ``args`` binds named parameters (``:name``) as values. Functions stored beside the table can be called. By default
    the given observations are registered as they lie there."""
    lake = lake or registered_observations(spark, data_dir)
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW weather_data AS SELECT {', '.join(spec.TABLE_COLUMNS)} FROM {lake.table}")
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_database(lake))
    try:
        return spark.sql(query, args=args or None)
    finally:
        spark.catalog.setCurrentDatabase(before)


def _database(lake: Lake) -> str:
    return lake.table.rsplit(".", 1)[0] if "." in lake.table else "default"


def store_station_history(lake: Lake) -> None:
    """Store the function ``station_history`` beside the lake's table; it sees rows that are added later."""
    lake.spark.sql(STATION_HISTORY.format(database=_database(lake), table=lake.table, ddl=spec.TABLE_DDL, columns=", ".join(spec.TABLE_COLUMNS)))


def station_history(spark: SparkSession, data_dir: str, station: str | None = None, first_day=None, last_day=None, lake: Lake | None = None) -> DataFrame:
    """One station's rows between two days, by the stored function; by default those of the station with the most rows."""
    lake = lake or registered_observations(spark, data_dir)
    store_station_history(lake)
    if station is None:
        most = "SELECT station_id FROM weather_data WHERE station_id IS NOT NULL GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1"
        found = adhoc_sql(spark, data_dir, most, lake=lake).first()
        station = found and found.station_id
    query = "SELECT * FROM station_history(CAST(:station AS STRING), CAST(:first_day AS DATE), CAST(:last_day AS DATE))"
    return adhoc_sql(spark, data_dir, query, {"station": station, "first_day": first_day, "last_day": last_day}, lake)
