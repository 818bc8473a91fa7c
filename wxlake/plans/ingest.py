"""Validation and parsing jobs over landed raw lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.json import encode_record
from wxlake.operators import parse, validate
from wxlake.operators.conform import conform
from wxlake.sources.fs import Files
from wxlake.sources.tables import read_table, staged, work_dir


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def requested_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested files that exist at the source, with or without lines."""
    return validate.manifest_files(
        read_table(spark, data_dir, "landing_manifest"), read_table(spark, data_dir, "source_files")
    )


def files_to_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files with landed lines and requested ones, so that empty files are reported too."""
    landed = _raw(spark, data_dir).select("file_name")
    return landed.union(requested_files(spark, data_dir)).distinct()


def records_from_raw(raw: DataFrame, **kw) -> DataFrame:
    """Parsed records of every accepted line (file_name, line_no + 11 fields)."""
    _, lines = validate.validated(raw, **kw)
    return parse.parse_records(validate.accepted_lines(lines))


def table_rows_from_raw(raw: DataFrame, **kw) -> DataFrame:
    """Observation-table rows of every accepted line."""
    return conform(records_from_raw(raw, **kw))


def split_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line split quote-aware into fields, as the first step of a load."""
    return validate.split_raw_fields(_raw(spark, data_dir))


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested file present at the source: loaded or skipped, with the reason."""
    return validate.check_headers(requested_files(spark, data_dir), _raw(spark, data_dir)).drop("header_line_no")


def header_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines removed from loaded files, leading and repeated ones."""
    _, lines = validate.validated(_raw(spark, data_dir))
    return validate.header_rows_dropped(lines)


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of loaded files rejected for not having exactly 10 fields."""
    _, lines = validate.validated(_raw(spark, data_dir))
    return validate.raw_line_rejects(lines)


def bad_run_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: whether and where 100 consecutive rejects abort it."""
    raw = _raw(spark, data_dir)
    headers = staged(validate.check_headers(raw.select("file_name").distinct(), raw), "headers")
    return validate.guard_report(headers, validate.classify_lines(raw, headers))


def ingest_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per requested file: header, rejected, accepted and ignored lines and status."""
    raw = _raw(spark, data_dir)
    headers, lines = validate.validated(raw, requested_files(spark, data_dir))
    return validate.ingest_counts(headers, raw, lines)


def unparsed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and numeric field: blank and unreadable values among accepted lines."""
    _, lines = validate.validated(_raw(spark, data_dir))
    return parse.unparsed_value_counts(validate.accepted_lines(lines))


def parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines of the landed files as typed records (the backfill rows)."""
    return records_from_raw(_raw(spark, data_dir))


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record as one UTF-8 JSON message text, null fields kept."""
    recs = records_from_raw(_raw(spark, data_dir))
    return recs.select(
        "file_name", "line_no",
        encode_record({k: F.col(k) for k in spec.MESSAGE_FIELDS}).alias("value"),
    )


def resume_points(raw: DataFrame, progress: DataFrame) -> DataFrame:
    """Per file: the line a resumed load starts at, from the latest saved
    position (ties: largest bytes_read), its last line and where the next would begin;
    files without a save start at 0. Files read to the end are left out."""
    latest = progress.groupBy("file_name").agg(
        F.max(F.struct("saved_at", "bytes_read")).getField("bytes_read").alias("position")
    )
    lines = raw.select("file_name", "line_no", "byte_offset", F.octet_length("line").alias("n"))
    pos = lines.join(latest, "file_name", "left").withColumn("position", F.coalesce("position", F.lit(0)))
    per_file = pos.groupBy("file_name").agg(
        F.max(F.when(F.col("byte_offset") <= F.col("position"), F.col("line_no"))).alias("start_line"),
        F.max(F.struct("line_no", (F.col("byte_offset") + F.col("n")).alias("end"))).getField("end").alias("end"),
        F.max("line_no").alias("last_line"),
        F.first("position").alias("position"),
    )
    return per_file.where(F.col("position") < F.col("end")).select(
        "file_name", F.coalesce("start_line", F.lit(0)).alias("start_line"), "last_line", (F.col("end") + 1).alias("bytes_read")
    )


def resume_file_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Records of the lines a resumed load still has to read: from the line
    holding each file's saved position on, validated as part of the whole file.

    The records are written below ``folder``, and then each file's new position,
    from which a later run with that folder goes on. A caller that stopped before it
    had used the records finds them by ``resumed_records``."""
    raw, progress = _raw(spark, data_dir), read_table(spark, data_dir, "ingest_progress")
    progress = progress.select("file_name", "bytes_read", "saved_at")
    folder = folder or work_dir(spark, "resumed")
    if Files(spark).glob(f"{folder}/saves/part-*"):
        progress = progress.unionByName(spark.read.parquet(f"{folder}/saves").drop("records"))
    starts = staged(resume_points(raw, progress), "resume-points")
    unread = records_from_raw(raw).join(starts, "file_name").where(F.col("line_no") >= F.col("start_line"))
    records = f"{folder}/records-{uuid.uuid4().hex}"
    unread.drop("start_line", "last_line", "bytes_read").write.parquet(records)
    # One file, so that the positions of a load appear together or not at all.
    saves = starts.select("file_name", "bytes_read", F.current_timestamp().alias("saved_at"), F.lit(records).alias("records"))
    saves.coalesce(1).write.mode("append").parquet(f"{folder}/saves")
    return spark.read.parquet(records)


def resumed_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all resumed loads in ``folder``, each once. What a load wrote before it was cut short does not count."""
    loads = spark.read.parquet(f"{folder}/saves").select("records").distinct().collect()
    return spark.read.parquet(*[r.records for r in loads]) if loads else spark.read.parquet(f"{folder}/records-*").limit(0)
