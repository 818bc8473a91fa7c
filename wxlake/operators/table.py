"""The partitioned observation table: creation, writes, partition
registration and pruned reads.

The table is plain Parquet under ``country_code=/year=/month=`` directories
with partitions tracked in the session catalog. Files become visible to
catalog readers only once their partition is registered.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake import spec

# Upper bound of rows per written file, so a hot partition is split into
# several files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000
# The least data worth a task of its own when writing partitions.
_LEAST = ("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k")


@contextmanager
def many_writers(spark: SparkSession):
    """While this lasts, small data is written by many tasks too: what takes the time are files, one for each partition."""
    name, least = _LEAST
    before = spark.conf.get(name)
    spark.conf.set(name, least)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def create_table(spark: SparkSession, table: str, location: str, ddl: str = spec.TABLE_DDL) -> None:
    """Create the database and the partitioned table at ``location`` if absent."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(spec.PARTITION_KEYS)}) LOCATION '{location}'"
    )


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(int(v))
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_partitions(spark: SparkSession, table: str, keys: list) -> int:
    """Add the given (country_code, year, month) partitions to the catalog
    in one idempotent statement; null values register as null partitions."""
    keys = sorted(set(tuple(k) for k in keys), key=lambda k: tuple("" if x is None else str(x) for x in k))
    if not keys:
        return 0
    clauses = " ".join(
        "PARTITION (" + ", ".join(f"{n}={_literal(v)}" for n, v in zip(spec.PARTITION_KEYS, k)) + ")"
        for k in keys
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
    return len(keys)


def partition_keys(rows: DataFrame) -> list:
    """Distinct partition keys of some rows, collected to the driver (their
    number is bounded by the table's partition count, not by its rows)."""
    return [tuple(r) for r in rows.select(*spec.PARTITION_KEYS).distinct().collect()]


def clustered(rows: DataFrame) -> DataFrame:
    """Cluster rows by partition key so each task writes few partitions;
    adaptive execution splits a hot key over several tasks."""
    return rows.hint("rebalance", *spec.PARTITION_KEYS)


def write_partitioned(rows: DataFrame, path: str, mode: str = "append", columns=spec.TABLE_COLUMNS) -> None:
    """Write table rows as Snappy Parquet under the partition directories."""
    with many_writers(rows.sparkSession):
        (
            clustered(rows.select(*columns))
            .write.mode(mode)
            .option("compression", "snappy")
            .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
            .partitionBy(*spec.PARTITION_KEYS)
            .parquet(path)
        )


def table_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the catalog table in table column order."""
    return spark.table(table).select(*spec.TABLE_COLUMNS)


def read_partition(spark: SparkSession, table: str, country_code, year, month) -> DataFrame:
    """One partition through the catalog; the key filter prunes directories."""
    cond = (
        F.col("country_code").eqNullSafe(F.lit(country_code))
        & F.col("year").eqNullSafe(F.lit(year).cast("int"))
        & F.col("month").eqNullSafe(F.lit(month).cast("int"))
    )
    return spark.table(table).where(cond).select(*spec.DATA_COLUMNS)
