"""Landing and progress jobs over the landing manifest and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxlake.sources import landing
from wxlake.sources.tables import read_table


def land_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested files are missing at the source, already landed, or new."""
    return landing.landing_plan(
        read_table(spark, data_dir, "landing_manifest"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "landed_objects"),
    )


def landed_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed objects whose size differs from the source file of the same name."""
    return landing.size_mismatches(
        read_table(spark, data_dir, "source_files"), read_table(spark, data_dir, "landed_objects")
    )


def ingest_progress_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each interrupted file load got, from its latest saved progress."""
    return landing.progress_status(
        read_table(spark, data_dir, "ingest_progress"), read_table(spark, data_dir, "source_files")
    )
