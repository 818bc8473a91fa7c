"""Weather-station data lake on Spark.

Turns raw daily weather-station files into a partitioned Parquet table:
validation and parsing of ';'-separated lines, JSON messages, Structured
Streaming ingest with idempotent batch commits, partition registration,
small-file compaction, statistics and analytics over the table.
"""

__version__ = "0.1.0"
