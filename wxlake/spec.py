"""Dataset spec: one place that names every field, default and key.

The raw files, the JSON messages and the table all derive their layout from
the constants below, so the four schemas cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Header marker: the first field of a header line of a raw station file.
HEADER_MARKER = "GHCN_DIN"
# Field separator of the raw files and the number of fields of a data line.
DELIMITER = ";"
FIELD_COUNT = 10
# A file is abandoned when this many rejected lines follow one another.
BAD_RUN_LIMIT = 100

# Message keys in the order the producer writes them; positions in the raw
# line that feed them. Coordinates (position 8) feed latitude and longitude.
MESSAGE_TEXT_FIELDS = ("ghcn_din", "date", "name", "country_code")
MESSAGE_NUMBER_FIELDS = ("prcp", "snow", "tmax", "tmin", "elevation", "latitude", "longitude")
MESSAGE_FIELDS = (
    "ghcn_din", "date", "prcp", "snow", "tmax", "tmin",
    "elevation", "name", "latitude", "longitude", "country_code",
)
RAW_POSITIONS = {
    "ghcn_din": 0, "date": 1, "prcp": 2, "snow": 3, "tmax": 4, "tmin": 5,
    "elevation": 6, "name": 7, "coordinates": 8, "country_code": 9,
}

# Message field -> table column.
RENAMES = {
    "ghcn_din": "station_id",
    "tmax": "temperature_max",
    "tmin": "temperature_min",
    "prcp": "precipitation",
}

# Values stored for missing fields (the table never holds null measures).
NUMBER_DEFAULT = 0.0
NAME_DEFAULT = ""
COUNTRY_DEFAULT = "UNKNOWN"

PARTITION_KEYS = ("country_code", "year", "month")
DATA_COLUMNS = (
    "station_id", "record_date", "temperature_max", "temperature_min",
    "precipitation", "snow", "elevation", "name", "latitude", "longitude",
)
TABLE_COLUMNS = DATA_COLUMNS + PARTITION_KEYS
MEASURE_COLUMNS = (
    "temperature_max", "temperature_min", "precipitation", "snow",
    "elevation", "latitude", "longitude",
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(f, T.StringType() if f in MESSAGE_TEXT_FIELDS else T.FloatType())
        for f in MESSAGE_FIELDS
    ]
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField(f, T.StringType() if f in MESSAGE_TEXT_FIELDS else T.DoubleType())
        for f in MESSAGE_FIELDS
    ]
)

TABLE_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("record_date", T.DateType()),
        *[T.StructField(c, T.DoubleType()) for c in ("temperature_max", "temperature_min", "precipitation", "snow", "elevation")],
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

TABLE_DDL = (
    "station_id STRING, record_date DATE, temperature_max DOUBLE, temperature_min DOUBLE, "
    "precipitation DOUBLE, snow DOUBLE, elevation DOUBLE, name STRING, latitude DOUBLE, "
    "longitude DOUBLE, country_code STRING, year INT, month INT"
)

# Directory name Hive-style layouts use for a null partition value.
NULL_PARTITION_DIR = "__HIVE_DEFAULT_PARTITION__"
