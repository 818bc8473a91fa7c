"""Climate summaries over the observation table.

Every function takes the table's rows (``weather_data``) and returns a
report. Stored defaults (0.0 for missing measures) are kept unless a report
says otherwise; NaN is handled explicitly, because Spark orders NaN above
every number while IEEE comparisons are false. Reports that work per
station-day first collapse repeated rows to one value per day, which also
bounds every per-station window to the number of calendar days.

The ``*_SQL`` constants state the same reports in DuckDB's dialect over a
view named ``weather_data``; the tests compare both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake import spec

KEYS = list(spec.PARTITION_KEYS)


def _duckdb(sql: str) -> str:
    """DuckDB folds isnan(column) to false from Parquet min/max statistics,
    which never include NaN; test the value's text form instead."""
    return re.sub(r"isnan\((\w+)\)", r"(CAST(\1 AS VARCHAR) = 'nan')", sql)


def _num(c: str) -> Column:
    """The column's value, or null when it is NaN."""
    return F.when(~F.isnan(c), F.col(c))


def _rounded_cents(c: str) -> Column:
    """Round half away from zero to two decimals as an exact decimal."""
    return F.round(F.col(c), 2).try_cast("decimal(18,2)")


def _located(df: DataFrame) -> DataFrame:
    return df.where(F.col("station_id").isNotNull() & F.col("record_date").isNotNull())


def station_days(weather: DataFrame) -> DataFrame:
    """One row per station and day with the mean of each reading."""
    return _located(weather).groupBy("station_id", "record_date").agg(
        F.avg("temperature_max").alias("tmax"),
        F.avg("temperature_min").alias("tmin"),
        F.avg("precipitation").alias("prcp"),
    )


# --- partition-level reports -------------------------------------------------

def monthly_country_summary(weather: DataFrame) -> DataFrame:
    return weather.groupBy(*KEYS).agg(
        F.count("*").alias("observations"),
        F.max("temperature_max").alias("highest_temperature"),
        F.sum(_rounded_cents("precipitation")).cast("decimal(18,2)").alias("total_precipitation"),
    )


MONTHLY_COUNTRY_SUMMARY_SQL = """
SELECT country_code, year, month, count(*) AS observations,
       max(temperature_max) AS highest_temperature,
       CAST(sum(round(CAST(precipitation AS DECIMAL(38,12)), 2)) AS DECIMAL(18,2)) AS total_precipitation
FROM weather_data GROUP BY ALL
"""


def list_partitions(weather: DataFrame) -> DataFrame:
    return weather.groupBy(*KEYS).agg(F.count("*").alias("row_count"))


LIST_PARTITIONS_SQL = "SELECT country_code, year, month, count(*) AS row_count FROM weather_data GROUP BY ALL"


def diurnal_range_by_country_month(weather: DataFrame) -> DataFrame:
    ok = ~F.isnan("temperature_max") & ~F.isnan("temperature_min")
    return weather.where(ok).groupBy(*KEYS).agg(
        F.avg(F.col("temperature_max") - F.col("temperature_min")).alias("mean_range"),
        F.count("*").alias("rows"),
    )


DIURNAL_RANGE_BY_COUNTRY_MONTH_SQL = _duckdb("""
SELECT country_code, year, month, avg(temperature_max - temperature_min) AS mean_range, count(*) AS rows
FROM weather_data WHERE NOT isnan(temperature_max) AND NOT isnan(temperature_min) GROUP BY ALL
""")


def snow_days_country_month(weather: DataFrame) -> DataFrame:
    snowy = ~F.isnan("snow") & (F.col("snow") > 0)
    return _located(weather).groupBy(*KEYS).agg(
        F.count_if(snowy).alias("snow_rows"),
        F.count_distinct(F.when(snowy, F.col("station_id")), F.when(snowy, F.col("record_date"))).alias("snow_station_days"),
        F.max(_num("snow")).alias("max_snow"),
    )


SNOW_DAYS_COUNTRY_MONTH_SQL = _duckdb("""
SELECT country_code, year, month,
       count(*) FILTER (WHERE snow > 0 AND NOT isnan(snow)) AS snow_rows,
       count(DISTINCT (station_id, record_date)) FILTER (WHERE snow > 0 AND NOT isnan(snow)) AS snow_station_days,
       max(snow) FILTER (WHERE NOT isnan(snow)) AS max_snow
FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL
""")


def default_value_share(weather: DataFrame) -> DataFrame:
    any_nan = F.lit(False)
    for c in spec.MEASURE_COLUMNS:
        any_nan = any_nan | F.isnan(c)
    return weather.groupBy(*KEYS).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("temperature_max") == 0.0).alias("tmax_zero"),
        F.count_if(F.col("temperature_min") == 0.0).alias("tmin_zero"),
        F.count_if(F.col("elevation") == 0.0).alias("elevation_zero"),
        F.count_if((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).alias("unlocated"),
        F.count_if(F.col("name") == "").alias("unnamed"),
        F.count_if(F.col("station_id").isNull()).alias("no_station"),
        F.count_if(any_nan).alias("nan_values"),
    )


DEFAULT_VALUE_SHARE_SQL = _duckdb("""
SELECT country_code, year, month, count(*) AS rows,
  count(*) FILTER (WHERE temperature_max = 0.0) AS tmax_zero,
  count(*) FILTER (WHERE temperature_min = 0.0) AS tmin_zero,
  count(*) FILTER (WHERE elevation = 0.0) AS elevation_zero,
  count(*) FILTER (WHERE latitude = 0.0 AND longitude = 0.0) AS unlocated,
  count(*) FILTER (WHERE name = '') AS unnamed,
  count(*) FILTER (WHERE station_id IS NULL) AS no_station,
  count(*) FILTER (WHERE isnan(temperature_max) OR isnan(temperature_min) OR isnan(precipitation)
     OR isnan(snow) OR isnan(elevation) OR isnan(latitude) OR isnan(longitude)) AS nan_values
FROM weather_data GROUP BY ALL
""")


def country_code_audit(weather: DataFrame) -> DataFrame:
    code = F.col("country_code")
    counts = weather.groupBy("country_code").agg(F.count("*").alias("rows"))
    issue = (
        F.when(code == spec.COUNTRY_DEFAULT, "unknown")
        .when(F.upper(code).rlike("^[A-Z]{2}$"), "lower_case")
        .otherwise("other")
    )
    return counts.where(~code.rlike("^[A-Z]{2}$")).select("country_code", issue.alias("issue"), "rows")


COUNTRY_CODE_AUDIT_SQL = """
SELECT country_code,
  CASE WHEN country_code = 'UNKNOWN' THEN 'unknown'
       WHEN regexp_full_match(upper(country_code), '[A-Z]{2}') THEN 'lower_case' ELSE 'other' END AS issue,
  count(*) AS rows
FROM weather_data WHERE NOT regexp_full_match(country_code, '[A-Z]{2}') GROUP BY ALL
"""


def yearly_country_summary(weather: DataFrame) -> DataFrame:
    return weather.groupBy("country_code", "year").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("rows"),
        F.avg("temperature_max").alias("mean_tmax"),
        F.max("temperature_max").alias("max_tmax"),
        F.min("temperature_min").alias("min_tmin"),
        F.sum(_rounded_cents("precipitation")).cast("decimal(20,2)").alias("total_precipitation"),
    )


YEARLY_COUNTRY_SUMMARY_SQL = """
SELECT country_code, year, count(DISTINCT station_id) AS stations, count(*) AS rows,
  avg(temperature_max) AS mean_tmax, max(temperature_max) AS max_tmax, min(temperature_min) AS min_tmin,
  CAST(sum(round(CAST(precipitation AS DECIMAL(38,12)), 2)) AS DECIMAL(20,2)) AS total_precipitation
FROM weather_data GROUP BY ALL
"""


def year_over_year_country(weather: DataFrame) -> DataFrame:
    yearly = weather.where(F.col("year").isNotNull()).groupBy("country_code", "month", "year").agg(
        F.avg(_num("temperature_max")).alias("mean_tmax")
    )
    w = Window.partitionBy("country_code", "month").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_mean = F.lag("mean_tmax").over(w)
    return yearly.select(
        "country_code", "month", "year", "mean_tmax",
        F.when(prev_year == F.col("year") - 1, F.col("mean_tmax") - prev_mean).alias("change"),
    )


YEAR_OVER_YEAR_COUNTRY_SQL = _duckdb("""
WITH y AS (SELECT country_code, month, year, avg(temperature_max) FILTER (WHERE NOT isnan(temperature_max)) AS mean_tmax
           FROM weather_data WHERE year IS NOT NULL GROUP BY ALL)
SELECT a.country_code, a.month, a.year, a.mean_tmax, a.mean_tmax - b.mean_tmax AS change
FROM y a LEFT JOIN y b ON a.country_code = b.country_code AND a.month IS NOT DISTINCT FROM b.month AND b.year = a.year - 1
""")


def hottest_days_top10(weather: DataFrame, k: int = 10) -> DataFrame:
    rows = _located(weather).where(~F.isnan("temperature_max"))
    w = Window.partitionBy("country_code").orderBy(
        F.col("temperature_max").desc(), "record_date", "station_id"
    )
    return (
        rows.select("country_code", "station_id", "record_date", "temperature_max")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country_code", F.col("rank").cast("int"), "station_id", "record_date", "temperature_max")
    )


def temperature_inversions(weather: DataFrame) -> DataFrame:
    ok = ~F.isnan("temperature_max") & ~F.isnan("temperature_min")
    return weather.where(ok & (F.col("temperature_min") > F.col("temperature_max"))).select(
        "station_id", "record_date", "country_code", "temperature_max", "temperature_min",
        (F.col("temperature_min") - F.col("temperature_max")).alias("gap"),
    )


TEMPERATURE_INVERSIONS_SQL = _duckdb("""
SELECT station_id, record_date, country_code, temperature_max, temperature_min, temperature_min - temperature_max AS gap
FROM weather_data WHERE temperature_min > temperature_max AND NOT isnan(temperature_min) AND NOT isnan(temperature_max)
""")


# --- station-level reports ---------------------------------------------------

def grid_cell_summary(weather: DataFrame) -> DataFrame:
    rows = weather.where(
        F.col("station_id").isNotNull() & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0))
    )
    return rows.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"), F.floor("longitude").cast("int").alias("cell_lon")
    ).agg(
        F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("rows"),
        F.avg(_num("temperature_max")).alias("mean_tmax"),
    )


GRID_CELL_SUMMARY_SQL = _duckdb("""
SELECT CAST(floor(latitude) AS INT) AS cell_lat, CAST(floor(longitude) AS INT) AS cell_lon,
  count(DISTINCT station_id) AS stations, count(*) AS rows,
  avg(temperature_max) FILTER (WHERE NOT isnan(temperature_max)) AS mean_tmax
FROM weather_data WHERE station_id IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0) GROUP BY ALL
""")


def unlocated_stations(weather: DataFrame) -> DataFrame:
    return (
        weather.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.bool_and((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)).alias("never"),
            F.count("*").alias("rows"),
            F.count_distinct("country_code").alias("country_codes"),
        )
        .where("never")
        .drop("never")
    )


UNLOCATED_STATIONS_SQL = """
SELECT station_id, count(*) AS rows, count(DISTINCT country_code) AS country_codes
FROM weather_data WHERE station_id IS NOT NULL GROUP BY station_id
HAVING bool_and(latitude = 0.0 AND longitude = 0.0)
"""


def wettest_stations_top20(weather: DataFrame, k: int = 20) -> DataFrame:
    totals = (
        weather.where(F.col("station_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("year", "station_id")
        .agg(F.sum(_rounded_cents("precipitation")).cast("decimal(20,2)").alias("total_precipitation"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_precipitation").desc(), "station_id")
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", F.col("rank").cast("int"), "station_id", "total_precipitation")
    )


WETTEST_STATIONS_TOP20_SQL = """
WITH t AS (SELECT year, station_id,
             CAST(sum(round(CAST(precipitation AS DECIMAL(38,12)), 2)) AS DECIMAL(20,2)) AS total_precipitation
           FROM weather_data WHERE station_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_precipitation DESC, station_id) AS rank FROM t)
SELECT year, CAST(rank AS INT) AS rank, station_id, total_precipitation FROM r WHERE rank <= 20
"""


def station_day_conflicts(weather: DataFrame) -> DataFrame:
    distinct_rows = _located(weather).groupBy(*spec.TABLE_COLUMNS).agg(F.count("*").alias("n"))
    tmax = _num("temperature_max")
    return (
        distinct_rows.groupBy("station_id", "record_date")
        .agg(
            F.sum("n").alias("rows"),
            F.count("*").alias("distinct_rows"),
            (F.max(tmax) - F.min(tmax)).alias("tmax_spread"),
        )
        .where(F.col("distinct_rows") >= 2)
    )


def daily_extremes(weather: DataFrame) -> DataFrame:
    rows = _located(weather)
    hi = F.min(F.when(~F.isnan("temperature_max"), F.struct((-F.col("temperature_max")).alias("v"), F.col("station_id").alias("s"))))
    lo = F.min(F.when(~F.isnan("temperature_min"), F.struct(F.col("temperature_min").alias("v"), F.col("station_id").alias("s"))))
    return rows.groupBy("record_date").agg(hi.alias("hi"), lo.alias("lo")).select(
        "record_date",
        (-F.col("hi.v")).alias("max_tmax"), F.col("hi.s").alias("max_station"),
        F.col("lo.v").alias("min_tmin"), F.col("lo.s").alias("min_station"),
    )


DAILY_EXTREMES_SQL = _duckdb("""
WITH r AS (SELECT * FROM weather_data WHERE record_date IS NOT NULL AND station_id IS NOT NULL),
hi AS (SELECT record_date, max(temperature_max) AS max_tmax FROM r WHERE NOT isnan(temperature_max) GROUP BY 1),
lo AS (SELECT record_date, min(temperature_min) AS min_tmin FROM r WHERE NOT isnan(temperature_min) GROUP BY 1),
d AS (SELECT DISTINCT record_date FROM r)
SELECT d.record_date, hi.max_tmax,
  (SELECT min(station_id) FROM r WHERE r.record_date = d.record_date AND r.temperature_max = hi.max_tmax) AS max_station,
  lo.min_tmin,
  (SELECT min(station_id) FROM r WHERE r.record_date = d.record_date AND r.temperature_min = lo.min_tmin) AS min_station
FROM d LEFT JOIN hi USING (record_date) LEFT JOIN lo USING (record_date)
""")


def monthly_climatology(weather: DataFrame) -> DataFrame:
    return _located(weather).groupBy("station_id", "month").agg(
        F.avg(_num("temperature_max")).alias("mean_tmax"),
        F.avg(_num("temperature_min")).alias("mean_tmin"),
        F.count_distinct("year").alias("years"),
        F.count("*").alias("rows"),
    )


MONTHLY_CLIMATOLOGY_SQL = _duckdb("""
SELECT station_id, month,
  avg(temperature_max) FILTER (WHERE NOT isnan(temperature_max)) AS mean_tmax,
  avg(temperature_min) FILTER (WHERE NOT isnan(temperature_min)) AS mean_tmin,
  count(DISTINCT year) AS years, count(*) AS rows
FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL
""")


def monthly_station_summary(weather: DataFrame) -> DataFrame:
    return _located(weather).groupBy("station_id", "year", "month").agg(
        F.count("*").alias("rows"),
        F.count_distinct("record_date").alias("days"),
        F.avg("temperature_max").alias("mean_tmax"),
        F.min("temperature_min").alias("min_tmin"),
        F.sum("precipitation").alias("total_precipitation"),
    )


MONTHLY_STATION_SUMMARY_SQL = """
SELECT station_id, year, month, count(*) AS rows, count(DISTINCT record_date) AS days,
  avg(temperature_max) AS mean_tmax, min(temperature_min) AS min_tmin, sum(precipitation) AS total_precipitation
FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL
"""


def freeze_days_per_station_year(weather: DataFrame) -> DataFrame:
    days = _located(weather).groupBy("station_id", "record_date").agg(
        F.bool_or(F.col("temperature_min") < 0).alias("freeze")
    )
    return days.groupBy("station_id", F.year("record_date").alias("year")).agg(
        F.count_if("freeze").alias("freeze_days"), F.count("*").alias("observed_days")
    )


FREEZE_DAYS_PER_STATION_YEAR_SQL = _duckdb("""
SELECT station_id, year(record_date) AS year,
  count(DISTINCT record_date) FILTER (WHERE temperature_min < 0 AND NOT isnan(temperature_min)) AS freeze_days,
  count(DISTINCT record_date) AS observed_days
FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL
""")


def station_completeness(weather: DataFrame) -> DataFrame:
    y = F.col("year")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        _located(weather)
        .groupBy("station_id", F.year("record_date").alias("year"))
        .agg(F.count_distinct("record_date").alias("observed_days"))
        .withColumn("days_in_year", F.when(leap, 366).otherwise(365).cast("int"))
        .withColumn("completeness", F.col("observed_days") / F.col("days_in_year"))
    )


STATION_COMPLETENESS_SQL = """
WITH c AS (SELECT station_id, year(record_date) AS year, count(DISTINCT record_date) AS observed_days
           FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL),
d AS (SELECT *, CAST(CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END AS INT) AS days_in_year FROM c)
SELECT *, observed_days / days_in_year AS completeness FROM d
"""


def station_metadata_drift(weather: DataFrame) -> DataFrame:
    return (
        weather.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("latitude", "longitude").alias("locations"),
            F.count_distinct("elevation").alias("elevations"),
            F.count_distinct("country_code").alias("country_codes"),
        )
        .where((F.col("names") > 1) | (F.col("locations") > 1) | (F.col("elevations") > 1) | (F.col("country_codes") > 1))
    )


STATION_METADATA_DRIFT_SQL = """
SELECT station_id, count(*) AS rows, count(DISTINCT name) AS names,
  count(DISTINCT (latitude, longitude)) AS locations, count(DISTINCT elevation) AS elevations,
  count(DISTINCT country_code) AS country_codes
FROM weather_data WHERE station_id IS NOT NULL GROUP BY station_id
HAVING count(DISTINCT name) > 1 OR count(DISTINCT (latitude, longitude)) > 1
    OR count(DISTINCT elevation) > 1 OR count(DISTINCT country_code) > 1
"""


# --- day-ordered reports -----------------------------------------------------

def cumulative_precipitation(weather: DataFrame) -> DataFrame:
    days = station_days(weather)
    w = Window.partitionBy("station_id", F.year("record_date")).orderBy("record_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return days.select("station_id", "record_date", F.sum("prcp").over(w).alias("ytd_precipitation"))


CUMULATIVE_PRECIPITATION_SQL = """
WITH d AS (SELECT station_id, record_date, avg(precipitation) AS p FROM weather_data
           WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL)
SELECT station_id, record_date,
  sum(p) OVER (PARTITION BY station_id, year(record_date) ORDER BY record_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_precipitation
FROM d
"""


def rolling_7day_precipitation(weather: DataFrame) -> DataFrame:
    days = station_days(weather).withColumn("day", F.unix_date("record_date"))
    w = Window.partitionBy("station_id").orderBy("day").rangeBetween(-6, 0)
    return days.select(
        "station_id", "record_date",
        F.sum("prcp").over(w).alias("precip_7d"),
        F.count("*").over(w).cast("int").alias("days_in_window"),
    )


ROLLING_7DAY_PRECIPITATION_SQL = """
WITH d AS (SELECT station_id, record_date, avg(precipitation) AS p FROM weather_data
           WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL)
SELECT a.station_id, a.record_date, sum(b.p) AS precip_7d, CAST(count(*) AS INT) AS days_in_window
FROM d a JOIN d b ON a.station_id = b.station_id AND b.record_date BETWEEN a.record_date - 6 AND a.record_date
GROUP BY a.station_id, a.record_date
"""


def growing_degree_days(weather: DataFrame, base: float = 10.0) -> DataFrame:
    days = station_days(weather)
    value = F.when(
        ~F.isnan("tmax") & ~F.isnan("tmin"),
        F.greatest(F.lit(0.0), (F.col("tmax") + F.col("tmin")) / 2 - base),
    ).otherwise(0.0)
    return days.groupBy("station_id", F.year("record_date").alias("year")).agg(
        F.sum(value).alias("gdd"), F.count("*").alias("days")
    )


GROWING_DEGREE_DAYS_SQL = _duckdb("""
WITH d AS (SELECT station_id, record_date, avg(temperature_max) AS tx, avg(temperature_min) AS tn FROM weather_data
           WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL)
SELECT station_id, year(record_date) AS year,
  sum(CASE WHEN isnan(tx) OR isnan(tn) THEN 0.0 ELSE greatest(0.0, (tx + tn) / 2 - 10) END) AS gdd, count(*) AS days
FROM d GROUP BY ALL
""")


def _runs(days: DataFrame, flag: Column, partition: list) -> DataFrame:
    """Maximal runs of consecutive calendar days where ``flag`` holds."""
    marked = days.where(flag).withColumn("day", F.unix_date("record_date"))
    w = Window.partitionBy(*partition).orderBy("day")
    return marked.withColumn("island", F.col("day") - F.row_number().over(w))


def heat_wave_runs(weather: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    days = station_days(weather)
    hot = ~F.isnan("tmax") & (F.col("tmax") >= threshold)
    runs = _runs(days, hot, ["station_id"])
    return (
        runs.groupBy("station_id", "island")
        .agg(
            F.min("record_date").alias("start_date"),
            F.max("record_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max("tmax").alias("peak_tmax"),
        )
        .where(F.col("days") >= min_days)
        .drop("island")
    )


HEAT_WAVE_RUNS_SQL = _duckdb("""
WITH d AS (SELECT station_id, record_date, avg(temperature_max) AS tx FROM weather_data
           WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL),
h AS (SELECT *, (record_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY station_id ORDER BY record_date) AS island
      FROM d WHERE tx >= 30.0 AND NOT isnan(tx))
SELECT station_id, min(record_date) AS start_date, max(record_date) AS end_date, CAST(count(*) AS INT) AS days, max(tx) AS peak_tmax
FROM h GROUP BY station_id, island HAVING count(*) >= 3
""")


def longest_dry_spell(weather: DataFrame) -> DataFrame:
    days = station_days(weather).withColumn("year", F.year("record_date"))
    runs = _runs(days, F.col("prcp") == 0, ["station_id", "year"])
    spells = runs.groupBy("station_id", "year", "island").agg(
        F.count("*").alias("n"), F.min("record_date").alias("start")
    )
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("start").alias("start")))
    return spells.groupBy("station_id", "year").agg(best.alias("b")).select(
        "station_id", "year", (-F.col("b.neg")).cast("int").alias("longest_days"), F.col("b.start").alias("start_date")
    )


LONGEST_DRY_SPELL_SQL = """
WITH d AS (SELECT station_id, record_date, year(record_date) AS year, avg(precipitation) AS p FROM weather_data
           WHERE station_id IS NOT NULL AND record_date IS NOT NULL GROUP BY ALL),
h AS (SELECT *, (record_date - DATE '1970-01-01') - row_number() OVER (PARTITION BY station_id, year ORDER BY record_date) AS island
      FROM d WHERE p = 0),
s AS (SELECT station_id, year, count(*) AS n, min(record_date) AS start FROM h GROUP BY station_id, year, island)
SELECT station_id, year, CAST(max(n) AS INT) AS longest_days, min(start) FILTER (WHERE n = (SELECT max(n) FROM s s2 WHERE s2.station_id = s.station_id AND s2.year = s.year)) AS start_date
FROM s GROUP BY station_id, year
"""


def temperature_anomalies(weather: DataFrame, sigmas: float = 3.0, min_rows: int = 10) -> DataFrame:
    rows = _located(weather).where(~F.isnan("temperature_max"))
    stats = (
        rows.groupBy("station_id", "month")
        .agg(
            F.avg("temperature_max").alias("mean"),
            F.stddev_pop("temperature_max").alias("stddev"),
            F.count("*").alias("n"),
        )
        .where((F.col("n") >= min_rows) & (F.col("stddev") > 0))
        .drop("n")
    )
    z = (F.col("temperature_max") - F.col("mean")) / F.col("stddev")
    return (
        rows.select("station_id", "month", "record_date", "temperature_max")
        .join(stats, ["station_id", "month"])
        .where(F.abs(F.col("temperature_max") - F.col("mean")) > sigmas * F.col("stddev"))
        .select("station_id", "record_date", "temperature_max", "mean", "stddev", z.alias("z"))
    )


TEMPERATURE_ANOMALIES_SQL = _duckdb("""
WITH r AS (SELECT * FROM weather_data WHERE station_id IS NOT NULL AND record_date IS NOT NULL AND NOT isnan(temperature_max)),
s AS (SELECT station_id, month, avg(temperature_max) AS mean, stddev_pop(temperature_max) AS stddev, count(*) AS n FROM r GROUP BY ALL)
SELECT r.station_id, r.record_date, r.temperature_max, s.mean, s.stddev, (r.temperature_max - s.mean) / s.stddev AS z
FROM r JOIN s ON r.station_id = s.station_id AND r.month = s.month
WHERE s.n >= 10 AND s.stddev > 0 AND abs(r.temperature_max - s.mean) > 3 * s.stddev
""")


# --- table reads -------------------------------------------------------------

def read_partition(weather: DataFrame, country_code: str | None = "US", year: int | None = 2020,
                   month: int | None = 1) -> DataFrame:
    """Rows of one partition, null keys matching null, data columns only."""
    cond = (
        F.col("country_code").eqNullSafe(F.lit(country_code))
        & F.col("year").eqNullSafe(F.lit(year).cast("int"))
        & F.col("month").eqNullSafe(F.lit(month).cast("int"))
    )
    return weather.where(cond).select(*spec.DATA_COLUMNS)


READ_PARTITION_SQL = """
SELECT station_id, record_date, temperature_max, temperature_min, precipitation, snow, elevation, name, latitude, longitude
FROM weather_data WHERE country_code = 'US' AND year = 2020 AND month = 1
"""


def distinct_rows(weather: DataFrame) -> DataFrame:
    """Rows without exact repeats over the 13 table columns (nulls equal, NaN equal)."""
    return weather.select(*spec.TABLE_COLUMNS).distinct()


DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {', '.join(spec.TABLE_COLUMNS)} FROM weather_data"
