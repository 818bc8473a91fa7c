"""Report jobs: each reads the input tables it needs from ``data_dir`` and
returns its report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.operators import analytics, messages, neighbours, reference, stats, storage
from wxlake.sources.tables import read_table


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_data")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_messages")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_batches")


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "data_files")


# Observation-table reports.

def monthly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations, highest temperature and total precipitation per country and month."""
    return analytics.monthly_country_summary(_weather(spark, data_dir))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty partitions of the table with their row counts."""
    return analytics.list_partitions(_weather(spark, data_dir))


def table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every table column."""
    return stats.column_profile(_weather(spark, data_dir))


def diurnal_range_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily temperature range per country and month."""
    return analytics.diurnal_range_by_country_month(_weather(spark, data_dir))


def grid_cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations on a one-degree grid for maps."""
    return analytics.grid_cell_summary(_weather(spark, data_dir))


def snow_days_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snow rows, snowy station-days and deepest snow per country and month."""
    return analytics.snow_days_country_month(_weather(spark, data_dir))


def unlocated_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that never report a location."""
    return analytics.unlocated_stations(_weather(spark, data_dir))


def wettest_stations_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the twenty stations with the most precipitation."""
    return analytics.wettest_stations_top20(_weather(spark, data_dir))


def station_day_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with more than one different reading."""
    return analytics.station_day_conflicts(_weather(spark, data_dir))


def default_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, rows carrying stored defaults or NaN."""
    return analytics.default_value_share(_weather(spark, data_dir))


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country codes that are not two upper-case letters."""
    return analytics.country_code_audit(_weather(spark, data_dir))


def temperature_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose minimum is above their maximum."""
    return analytics.temperature_inversions(_weather(spark, data_dir))


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, the highest maximum and lowest minimum with their stations."""
    return analytics.daily_extremes(_weather(spark, data_dir))


def monthly_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: mean temperatures and years covered."""
    return analytics.monthly_climatology(_weather(spark, data_dir))


def year_over_year_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and month of year: mean maximum and change from the year before."""
    return analytics.year_over_year_country(_weather(spark, data_dir))


def cumulative_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date precipitation per station and observed day."""
    return analytics.cumulative_precipitation(_weather(spark, data_dir))


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growing degree days over base 10 per station and year."""
    return analytics.growing_degree_days(_weather(spark, data_dir))


def heat_wave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more days at or above 30 degrees."""
    return analytics.heat_wave_runs(_weather(spark, data_dir))


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days, rows, mean maximum, lowest minimum, precipitation."""
    return analytics.monthly_station_summary(_weather(spark, data_dir))


def yearly_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country and year: stations, rows, temperatures and precipitation."""
    return analytics.yearly_country_summary(_weather(spark, data_dir))


def hottest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the ten hottest observations."""
    return analytics.hottest_days_top10(_weather(spark, data_dir))


def freeze_days_per_station_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days below zero per station and year."""
    return analytics.freeze_days_per_station_year(_weather(spark, data_dir))


def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of dry observed days per station and year."""
    return analytics.longest_dry_spell(_weather(spark, data_dir))


def rolling_7day_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day precipitation total per station and observed day."""
    return analytics.rolling_7day_precipitation(_weather(spark, data_dir))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum temperatures more than three deviations from the station's monthly mean."""
    return analytics.temperature_anomalies(_weather(spark, data_dir))


def station_metadata_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose rows disagree on name, location, elevation or country."""
    return analytics.station_metadata_drift(_weather(spark, data_dir))


def station_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reference row per station from its most common attributes."""
    return reference.station_reference(_weather(spark, data_dir))


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's five nearest others with their distances."""
    return neighbours.station_neighbours(_weather(spark, data_dir))


def station_day_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's highest temperature as its nearest neighbours of that day suggest it."""
    days = messages.curated_station_days(_messages(spark, data_dir))
    return neighbours.station_day_estimates(days, _weather(spark, data_dir))


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of calendar days observed per station and year."""
    return analytics.station_completeness(_weather(spark, data_dir))


def read_partition(spark: SparkSession, data_dir: str, country_code: str | None = "US",
                   year: int | None = 2020, month: int | None = 1) -> DataFrame:
    """Rows of one partition by its key values, a null-date partition included."""
    return analytics.read_partition(_weather(spark, data_dir), country_code, year, month)


def approx_distinct_stations_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched count of reporting stations per partition."""
    return stats.approx_distinct_stations(_weather(spark, data_dir))


def approx_tmax_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of maximum temperature per partition."""
    return stats.approx_tmax_quantiles(_weather(spark, data_dir))


def heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations holding at least one percent of the rows."""
    return stats.heavy_hitter_stations(_weather(spark, data_dir))


# Storage-listing reports.

def partition_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files, bytes and newest file per partition directory."""
    return storage.partition_file_counts(_listing(spark, data_dir))


def partition_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest record date and file time per partition, to spot partitions that are no longer fed."""
    return storage.partition_freshness(_weather(spark, data_dir), _listing(spark, data_dir))


def compaction_candidates(spark: SparkSession, data_dir: str, threshold: int = 10,
                          cap: int | None = None) -> DataFrame:
    """Partitions a compaction run should rewrite, worst first."""
    return storage.compaction_candidates(_listing(spark, data_dir), threshold, cap)


def register_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog partitions to add and stale ones, from the storage listing."""
    return storage.register_plan(_listing(spark, data_dir), read_table(spark, data_dir, "catalog_partitions"))


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage files no query should see."""
    return storage.orphan_files(_listing(spark, data_dir), _weather(spark, data_dir).select("file_path"))


# Message-topic reports.

def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic message decoded into the eleven typed fields."""
    return messages.decode_messages(_messages(spark, data_dir))


def message_field_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each message field arrives null, NaN or missing."""
    return messages.field_null_rates(_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values sent more than once."""
    return messages.duplicate_values(_messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages arriving more than a month after later-dated ones on their partition."""
    return messages.late_arrivals(_messages(spark, data_dir))


def stream_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed position and waiting messages per topic partition."""
    return messages.stream_backlog(_messages(spark, data_dir), _batches(spark, data_dir))


def batch_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table partitions each stream batch touches."""
    return messages.batch_partition_keys(_messages(spark, data_dir), _batches(spark, data_dir))


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake metrics per stream batch."""
    return messages.stream_batch_metrics(_messages(spark, data_dir), _batches(spark, data_dir))


def table_vs_stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition, stored rows against rows the stream should have produced."""
    return messages.table_vs_stream_audit(_weather(spark, data_dir), _messages(spark, data_dir))
