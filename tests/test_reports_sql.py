import os

import pytest

from tests.helpers import assert_same, duck
from wxlake.operators import analytics
from wxlake.plans import reports

PAIRS = [
    (reports.monthly_country_summary, analytics.MONTHLY_COUNTRY_SUMMARY_SQL),
    (reports.list_partitions, analytics.LIST_PARTITIONS_SQL),
    (reports.diurnal_range_by_country_month, analytics.DIURNAL_RANGE_BY_COUNTRY_MONTH_SQL),
    (reports.snow_days_country_month, analytics.SNOW_DAYS_COUNTRY_MONTH_SQL),
    (reports.default_value_share, analytics.DEFAULT_VALUE_SHARE_SQL),
    (reports.country_code_audit, analytics.COUNTRY_CODE_AUDIT_SQL),
    (reports.yearly_country_summary, analytics.YEARLY_COUNTRY_SUMMARY_SQL),
    (reports.year_over_year_country, analytics.YEAR_OVER_YEAR_COUNTRY_SQL),
    (reports.temperature_inversions, analytics.TEMPERATURE_INVERSIONS_SQL),
    (reports.grid_cell_summary, analytics.GRID_CELL_SUMMARY_SQL),
    (reports.unlocated_stations, analytics.UNLOCATED_STATIONS_SQL),
    (reports.wettest_stations_top20, analytics.WETTEST_STATIONS_TOP20_SQL),
    (reports.daily_extremes, analytics.DAILY_EXTREMES_SQL),
    (reports.monthly_climatology, analytics.MONTHLY_CLIMATOLOGY_SQL),
    (reports.monthly_station_summary, analytics.MONTHLY_STATION_SUMMARY_SQL),
    (reports.freeze_days_per_station_year, analytics.FREEZE_DAYS_PER_STATION_YEAR_SQL),
    (reports.station_completeness, analytics.STATION_COMPLETENESS_SQL),
    (reports.station_metadata_drift, analytics.STATION_METADATA_DRIFT_SQL),
    (reports.cumulative_precipitation, analytics.CUMULATIVE_PRECIPITATION_SQL),
    (reports.rolling_7day_precipitation, analytics.ROLLING_7DAY_PRECIPITATION_SQL),
    (reports.growing_degree_days, analytics.GROWING_DEGREE_DAYS_SQL),
    (reports.heat_wave_runs, analytics.HEAT_WAVE_RUNS_SQL),
    (reports.longest_dry_spell, analytics.LONGEST_DRY_SPELL_SQL),
    (reports.temperature_anomalies, analytics.TEMPERATURE_ANOMALIES_SQL),
    (reports.read_partition, analytics.READ_PARTITION_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(spark, data_root, sf, query, sql):
    d = os.path.join(data_root, sf)
    assert_same(query(spark, d), duck(d), sql)
