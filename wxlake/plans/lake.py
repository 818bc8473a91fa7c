"""Jobs that write the lake: backfill, streaming ingest, restart, running
counts and partition reloads. Each job takes a ``Lake``, which may hold a table
already, and returns the table read back through the catalog. Without one it
makes a new table below the session's checkpoint root."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.json import encode_record
from wxlake.operators import corrections, parse, reference, summaries, validate
from wxlake.operators import messages as msg
from wxlake.operators import table as tbl
from wxlake.operators.conform import conform
from wxlake.operators.maintenance import in_partitions, open_batches, rewrite_partitions
from wxlake.plans.ingest import files_to_load, records_from_raw, requested_files, resume_points
from wxlake.sources.fs import Files
from wxlake.sources.tables import read_table, staged, work_dir
from wxlake.streaming import silence, stream
from wxlake.streaming.commit import GroupCommitter, TableCommitter

PARTIALS_DDL = "station_id STRING, rows BIGINT, country_code STRING, year INT, month INT"
PARTIALS_COLUMNS = ("station_id", "rows", "country_code", "year", "month")
# Topic partitions of the file transport and the most messages per topic segment.
TOPIC_PARTITIONS = 3
SEGMENT_MESSAGES = 1_000_000
# Messages per segment where batches are capped: the cap is kept in whole segments.
CAPPED_SEGMENT_MESSAGES = 2_500


class Lake:
    """Locations of one lake: table, checkpoints, topic and side outputs.

    Give ``root`` and ``table`` to work on a lasting lake. Reports of each run
    are added to those before, with the time in ``reported_at``.
    """

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None, table: str | None = None):
        self.spark = spark
        self.root = (root or work_dir(spark, purpose)).rstrip("/")
        self.table = table or f"weather.weather_data_{uuid.uuid4().hex[:10]}"
        self.location = f"{self.root}/weather_data"
        self.topic = f"{self.root}/topic"
        self.checkpoint = f"{self.root}/checkpoints"
        self.reports = f"{self.root}/reports"

    def create(self) -> "Lake":
        tbl.create_table(self.spark, self.table, self.location)
        return self

    def rows(self) -> DataFrame:
        return tbl.table_rows(self.spark, self.table)

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write derived rows to a new folder and let the view ``<table>_<name>`` show them from now on."""
        view, path = f"{self.table}_{name}", f"{self.root}/{name}/{uuid.uuid4().hex[:10]}"
        rows.write.parquet(path)
        if "." in view:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.split('.')[0]}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
        return self.spark.table(view)

    def committer(self, tag: str, **kw) -> TableCommitter:
        return TableCommitter(self.spark, self.table, self.location, tag, **kw)


def stored_observations(spark: SparkSession, data_dir: str, purpose: str) -> Lake:
    """A new lake whose table holds the stored observations."""
    lake = Lake(spark, purpose).create()
    lake.committer("load").commit(read_table(spark, data_dir, "weather_data").select(*spec.TABLE_COLUMNS), 0)
    return lake


def _write_report(df: DataFrame, path: str) -> None:
    df.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(path)


def write_validation_reports(headers: DataFrame, lines: DataFrame, raw: DataFrame, out: str) -> None:
    """Rejected lines, per-file status and counts, and header checks."""
    _write_report(validate.raw_line_rejects(lines), f"{out}/rejects")
    _write_report(validate.ingest_counts(headers, raw, lines), f"{out}/file_status")
    _write_report(headers.drop("header_line_no"), f"{out}/header_check")


def publish_messages(records: DataFrame, topic_dir: str, partitions: int = TOPIC_PARTITIONS) -> None:
    """Publish one keyless JSON message per record to the topic folder.

    The file transport keeps the source file and line next to each message
    (a broker would carry them as headers); readers select the topic columns.
    """
    out = records.select(
        (F.pmod(F.xxhash64("file_name", "line_no"), F.lit(partitions))).cast("int").alias("msg_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.current_timestamp().alias("msg_timestamp"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.encode(encode_record({k: F.col(k) for k in spec.MESSAGE_FIELDS}), "UTF-8").alias("value"),
        "file_name", "line_no",
    )
    out.write.mode("append").option("maxRecordsPerFile", SEGMENT_MESSAGES).parquet(topic_dir)


def backfill_to_messages(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Validate and parse the landed files, publish each accepted line as a
    JSON message, write rejects and per-file status; return the published
    records decoded back from the topic."""
    lake = lake or Lake(spark, "backfill-messages")
    raw = read_table(spark, data_dir, "raw_lines")
    headers, lines = validate.validated(raw, files_to_load(spark, data_dir))
    write_validation_reports(headers, lines, raw, lake.reports)
    publish_messages(parse.parse_records(validate.accepted_lines(lines)), lake.topic)
    decoded = F.from_json(F.col("value").cast("string"), spec.PARSED_SCHEMA)
    return spark.read.parquet(lake.topic).select("file_name", "line_no", decoded.alias("r")).select(
        "file_name", "line_no", *[F.col(f"r.{k}").alias(k) for k in spec.MESSAGE_FIELDS]
    )


def backfill_to_table(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load the landed files straight into a partitioned table (created
    if absent, partitions registered) with rejects and per-file status."""
    lake = (lake or Lake(spark, "backfill-table")).create()
    load_once(lake, "backfill", delivered_rows(lake, data_dir))
    return lake.rows()


def delivered_rows(lake: Lake, data_dir: str, keep: tuple = ()) -> DataFrame:
    """Table rows of all accepted lines of the station files; rejects and the files' status are reported."""
    raw = read_table(lake.spark, data_dir, "raw_lines")
    headers, lines = validate.validated(raw, files_to_load(lake.spark, data_dir))
    write_validation_reports(headers, lines, raw, lake.reports)
    return conform(parse.parse_records(validate.accepted_lines(lines)), keep=keep)


def next_load(lake: Lake, kind: str) -> int:
    """The number of the next load of a kind. One that was cut short keeps its number, so the next run finishes it."""
    return len(Files(lake.spark).glob(f"{lake.location}/_commits/{kind}-*"))


def load_once(lake: Lake, kind: str, rows: DataFrame) -> None:
    """Append ``rows`` as one load. After a load of this kind that was cut short, finish that one instead, with the rows it had."""
    lake.committer(kind).commit(rows, next_load(lake, kind))


def load_receipt(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load the station files and return how many rows each file put into each partition.

    The rows are written down with their file names, and both the table and the receipt come from there. The receipt
    is kept below the lake's reports with the number of its load."""
    lake = (lake or Lake(spark, "receipt")).create()
    rows = staged(delivered_rows(lake, data_dir, keep=("file_name",)), "load")
    receipt = staged(rows.groupBy("file_name", *spec.PARTITION_KEYS).agg(F.count("*").alias("rows_written")), "receipt")
    _write_report(receipt.withColumn("load", F.lit(next_load(lake, "backfill"))), f"{lake.reports}/receipts")
    load_once(lake, "backfill", rows)
    return receipt


def finish_file_load(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Finish a load that stopped half-way without usable progress: append the delivered rows that the table lacks.

    A row counts as often as it was delivered. By default the table is a new one with the stored observations."""
    lake = lake or stored_observations(spark, data_dir, "finish-load")
    # A run of this job that was cut short has its rows in place; until they are published, the table can't tell what it lacks.
    if open_batches(spark, Files(spark).qualify(lake.location)):
        load_once(lake, "finish", lake.rows().limit(0))
    fresh = staged(delivered_rows(lake, data_dir), "delivered")
    if keys := tbl.partition_keys(fresh):
        load_once(lake, "finish", corrections.lacking(lake.rows().where(in_partitions(keys)), fresh))
    return lake.rows()


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which station files bring new or changed station-days, whatever their size and the order of lines."""
    raw = read_table(spark, data_dir, "raw_lines")
    fresh = staged(conform(records_from_raw(raw), keep=("file_name",)), "delivered")
    return corrections.changed_days_per_file(read_table(spark, data_dir, "weather_data"), fresh, raw.select("file_name").distinct())


def rollup_statistics(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Station counts and temperature quantiles on three levels, from summaries of partitions that are kept in the lake."""
    lake = lake or stored_observations(spark, data_dir, "rollup")
    return summaries.rollup(summaries.refreshed(spark, lake.table, lake.location, f"{lake.root}/sketches", summaries.sketches))


def refresh_country_report(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Append the waiting messages and bring the monthly country report up to date, reading only changed partitions.

    ``updated`` marks partitions that got rows now. Changes by other jobs are taken in first, without that mark."""
    lake = lake or stored_observations(spark, data_dir, "country-report")
    report = lambda: summaries.refreshed(spark, lake.table, lake.location, f"{lake.root}/country_report", summaries.country_report)
    report()
    replay_undone(lake, read_table(spark, data_dir, "weather_messages"), read_table(spark, data_dir, "stream_batches"))
    return report().withColumnRenamed("changed", "updated").drop("mark")


def stream_topic(lake: Lake) -> DataFrame:
    """Stream the lake's topic into its table, from where the last run stopped."""
    lake.create()
    stream.run_to_table(lake.spark, stream.file_messages(lake.spark, lake.topic), lake.table, lake.location,
                        f"{lake.checkpoint}/stream", tag="stream")
    return lake.rows()


def stream_to_table(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Put the messages into a topic and stream them all into a table."""
    lake = lake or Lake(spark, "stream")
    stream.publish_topic(read_table(spark, data_dir, "weather_messages"), lake.topic, SEGMENT_MESSAGES)
    return stream_topic(lake)


def silent_stations(spark: SparkSession, data_dir: str, lake: Lake | None = None, hours: int = 48) -> DataFrame:
    """Stream the messages, raise an alert for each station that sends nothing for over ``hours``, and return all silences.

    The alerts stay below the lake's reports; a later run with the same lake goes on from there."""
    lake = lake or Lake(spark, "silence")
    folder = f"{lake.reports}/silence"
    stream.publish_topic(read_table(spark, data_dir, "weather_messages"), lake.topic, SEGMENT_MESSAGES)
    silence.watch(stream.file_messages(spark, lake.topic), folder, f"{lake.checkpoint}/silence", hours)
    return silence.silences(silence.seen_so_far(spark, folder), hours)


def stream_with_intake_cap(spark: SparkSession, data_dir: str, max_messages: int = 10_000,
                           processing_time: str | None = None) -> DataFrame:
    """The message stream with at most ``max_messages`` per batch. A finite
    run drains the topic and stops; pass ``processing_time='10 seconds'`` to
    trigger on a fixed interval instead."""
    lake = Lake(spark, "stream-capped").create()
    per_segment = min(CAPPED_SEGMENT_MESSAGES, max_messages)
    stream.publish_topic(read_table(spark, data_dir, "weather_messages"), lake.topic, per_segment)
    src = stream.file_messages(spark, lake.topic, max_segments_per_trigger=max(1, max_messages // per_segment))
    q = stream.run_to_table(spark, src, lake.table, lake.location, lake.checkpoint, tag="capped",
                            processing_time=processing_time, grouped=True)
    if processing_time is not None:
        q.processAllAvailable()
        q.stop()
    return lake.rows()


def replay_undone(lake: Lake, messages: DataFrame, batches: DataFrame) -> None:
    """Write every message that no committed batch covers, once.

    Uncommitted batches keep their offset ranges. Messages past every range
    become one more batch, whose ranges are noted in the lake before anything
    is written, so a restart finds them again. Only these messages are decoded.
    """
    spark, keys = lake.spark, list(msg.MSG_KEYS)
    committer, notes, files = lake.committer("restart"), f"{lake.checkpoint}/planned", Files(spark)
    log = batches.select("batch_id", "msg_partition", "start_offset", "end_offset", "committed")
    if noted := files.glob(f"{notes}/*/part-*"):
        log = log.unionByName(spark.read.schema(log.schema).parquet(*noted))
    offsets = messages.select(*keys)
    last_id = log.agg(F.max("batch_id")).first()[0]
    new = offsets.join(msg.batch_members(offsets, log).select(*keys), keys, "left_anti").groupBy("msg_partition").agg(
        F.min("msg_offset").alias("start_offset"), (F.max("msg_offset") + 1).alias("end_offset")
    )
    note = f"{notes}/{uuid.uuid4().hex}"
    new.select(F.lit(0 if last_id is None else last_id + 1).cast("long").alias("batch_id"), "*", F.lit(False).alias("committed")).write.parquet(note)
    log = log.unionByName(spark.read.schema(log.schema).parquet(note))
    ids = [r.batch_id for r in log.where("NOT committed").select("batch_id").distinct().orderBy("batch_id").collect()]
    waiting = [i for i in ids if not committer.is_committed(i)]
    if not waiting:
        return
    is_open = ~F.col("committed") & F.col("batch_id").isin(waiting)
    done = msg.batch_members(offsets, log.where(~is_open)).select(*keys)
    undone = msg.batch_members(offsets, log.where(is_open)).groupBy(*keys).agg(F.min("batch_id").alias("batch_id"))
    picked = messages.join(undone.join(done, keys, "left_anti"), keys)
    rows = staged(conform(msg.decoded(picked, keep=("batch_id",)), keep=("batch_id",)), "undone", by=("batch_id",))
    for batch_id in waiting:
        committer.commit(rows.where(F.col("batch_id") == batch_id), batch_id)


def restart_stream_from_checkpoint(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Resume from the batch log: replay uncommitted batches with their
    recorded ranges, then the messages past every planned range, each
    committed once; return the table's rows (by default, a new table's)."""
    lake = (lake or Lake(spark, "restart")).create()
    replay_undone(lake, read_table(spark, data_dir, "weather_messages"), read_table(spark, data_dir, "stream_batches"))
    return lake.rows()


def load_unread_lines(lake: Lake, raw: DataFrame, progress: DataFrame) -> None:
    """Append the records of lines past each file's saved position.

    What a load covers is noted in the lake before anything is written, and
    counts as progress once its rows are committed. A restart first finishes
    the load that was cut short.
    """
    spark, committer, files = lake.spark, lake.committer("lines"), Files(lake.spark)
    notes = f"{lake.checkpoint}/loads"
    noted = len(files.glob(f"{notes}/*/_SUCCESS"))

    def finish(number: int) -> None:
        if committer.is_committed(number):
            return
        part = spark.read.parquet(f"{notes}/{number}")
        fresh = records_from_raw(raw).join(part, "file_name").where("line_no BETWEEN start_line AND last_line")
        committer.commit(conform(fresh), number)

    if noted:
        finish(noted - 1)
        progress = progress.select("file_name", "bytes_read", "saved_at").unionByName(
            spark.read.parquet(*[f"{notes}/{n}" for n in range(noted)]).select("file_name", "bytes_read", "saved_at"))
    resume_points(raw, progress).withColumn("saved_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{notes}/{noted}")
    finish(noted)


def catch_up_table(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Bring a table up to date after an interruption: append the messages and
    station-file lines that it lacks. By default the table is a new one with
    the stored observations; a second run on the same lake adds nothing."""
    lake = lake or stored_observations(spark, data_dir, "catch-up")
    replay_undone(lake, read_table(spark, data_dir, "weather_messages"), read_table(spark, data_dir, "stream_batches"))
    raw = read_table(spark, data_dir, "raw_lines")
    headers, lines = validate.validated(raw, files_to_load(spark, data_dir))
    write_validation_reports(headers, lines, raw, lake.reports)
    load_unread_lines(lake, raw, read_table(spark, data_dir, "ingest_progress"))
    return lake.rows()


def stream_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running rows and stations per partition, updated batch by batch from
    the message stream; each batch's partial counts commit exactly once."""
    lake = Lake(spark, "partition-counts")
    partials_table = f"{lake.table}_partials"
    partials_location = f"{lake.root}/partials"
    tbl.create_table(spark, partials_table, partials_location, ddl=PARTIALS_DDL)
    stream.publish_topic(read_table(spark, data_dir, "weather_messages"), lake.topic, SEGMENT_MESSAGES)
    committer = TableCommitter(spark, partials_table, partials_location, "counts", columns=PARTIALS_COLUMNS)
    src = stream.file_messages(spark, lake.topic, max_segments_per_trigger=4)
    query = (
        src.writeStream
        .foreachBatch(lambda batch, batch_id: committer.commit(stream.partition_count_partials(batch), batch_id))
        .option("checkpointLocation", lake.checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return stream.running_partition_counts(spark.table(partials_table))


def reload_partition_from_files(spark: SparkSession, data_dir: str, country_code: str | None = "US",
                                year: int | None = 2020, month: int | None = 1) -> DataFrame:
    """Replace one partition of a copy of the table with rows re-ingested
    from the raw files; other partitions keep their files."""
    lake = stored_observations(spark, data_dir, "reload")
    fresh = conform(records_from_raw(read_table(spark, data_dir, "raw_lines")))
    key = (
        F.col("country_code").eqNullSafe(F.lit(country_code))
        & F.col("year").eqNullSafe(F.lit(year).cast("int"))
        & F.col("month").eqNullSafe(F.lit(month).cast("int"))
    )
    rewrite_partitions(spark, lake.table, lake.location, [(country_code, year, month)], fresh.where(key))
    return tbl.read_partition(spark, lake.table, country_code, year, month)


def merge_station_files(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Load re-delivered station files so that their readings replace the
    stored ones of the same station and day. New rows without station or date
    are set aside below the lake's reports. Only partitions that lose or gain
    rows are rewritten."""
    lake = lake or stored_observations(spark, data_dir, "merge")
    raw = read_table(spark, data_dir, "raw_lines")
    headers, lines = validate.validated(raw, files_to_load(spark, data_dir))
    write_validation_reports(headers, lines, raw, lake.reports)
    fresh, aside = corrections.split_dated(staged(conform(parse.parse_records(validate.accepted_lines(lines))), "delivered"))
    _write_report(aside, f"{lake.reports}/set_aside")
    stored = lake.rows()
    keys = tbl.partition_keys(corrections.superseded(stored, fresh).unionByName(fresh))
    if keys:
        rows = corrections.kept(stored.where(in_partitions(keys)), fresh).unionByName(fresh)
        rewrite_partitions(spark, lake.table, lake.location, keys, rows)
    return lake.rows()


def repair_country_codes(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Move rows stored under a missing or malformed country code to their
    station's country, rewriting only partitions that lose or gain rows. The
    rows moved per old and new code are reported."""
    lake = lake or stored_observations(spark, data_dir, "countries")
    repaired = staged(corrections.repaired_country_codes(lake.rows()), "repaired")
    moved = repaired.where("old_code IS DISTINCT FROM country_code")
    _write_report(moved.groupBy("old_code", "country_code").agg(F.count("*").alias("rows")), f"{lake.reports}/moved_codes")
    keys = tbl.partition_keys(moved.select(F.col("old_code").alias("country_code"), "year", "month").union(moved.select(*spec.PARTITION_KEYS)))
    if keys:
        rewrite_partitions(spark, lake.table, lake.location, keys, repaired.where(in_partitions(keys)).select(*spec.TABLE_COLUMNS))
    return lake.rows()


def curated_station_days(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the table of one row per station and day from the messages."""
    lake = lake or Lake(spark, "station-days")
    return lake.save(msg.curated_station_days(read_table(spark, data_dir, "weather_messages")), "station_days")


def station_reference_scd(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build the dated history of each station's name, location, elevation and country."""
    lake = lake or Lake(spark, "station-history")
    return lake.save(reference.station_history(read_table(spark, data_dir, "weather_data")), "station_history")


def replay_table_to_topic(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish every stored observation as a message again; return the
    fields of the messages in the topic."""
    lake = lake or Lake(spark, "replay")
    messages = stream.observation_messages(read_table(spark, data_dir, "weather_data"))
    stream.publish_topic(messages, lake.topic, SEGMENT_MESSAGES)
    sent = F.from_json(F.col("value").cast("string"), spec.PARSED_SCHEMA)
    return spark.read.parquet(lake.topic).select(sent.alias("r")).select("r.*")


def end_to_end_ingest(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Land the requested files, validate and publish their lines as
    messages, and stream the messages into a partitioned table."""
    from wxlake.sources.landing import landing_plan

    lake = (lake or Lake(spark, "ingest")).create()
    plan = landing_plan(
        read_table(spark, data_dir, "landing_manifest"),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "landed_objects"),
    )
    _write_report(plan, f"{lake.reports}/landing")
    present = plan.where(F.col("status") != "missing").select("file_name")
    raw = read_table(spark, data_dir, "raw_lines").join(present, "file_name", "left_semi")
    headers, lines = validate.validated(raw, requested_files(spark, data_dir))
    write_validation_reports(headers, lines, raw, lake.reports)
    publish_messages(parse.parse_records(validate.accepted_lines(lines)), lake.topic)
    stream.run_to_table(spark, stream.file_messages(spark, lake.topic, max_segments_per_trigger=4),
                        lake.table, lake.location, lake.checkpoint, tag="ingest", grouped=True)
    return lake.rows()


def ingest_landing_folder(spark: SparkSession, landing_dir: str, lake: Lake,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Load every newly landed station file once, straight into the table;
    a restart with the same lake resumes after the files already loaded."""
    from wxlake.streaming.landing import LandingBatchLoader, landing_stream

    lake.create()
    committer = GroupCommitter(lake.committer("landing"))
    loader = LandingBatchLoader(committer, f"{lake.reports}/landing")
    query = (
        landing_stream(spark, landing_dir, max_files_per_trigger).writeStream
        .foreachBatch(loader).option("checkpointLocation", f"{lake.checkpoint}/landing")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    committer.publish()
    return lake.rows()


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic, setting aside messages that are not one JSON object
    in a quarantine table while decodable ones flow into the observation
    table; return the quarantined messages."""
    lake = Lake(spark, "quarantine").create()
    quarantine = f"{lake.root}/quarantine"
    stream.publish_topic(read_table(spark, data_dir, "weather_messages"), lake.topic, SEGMENT_MESSAGES)
    committer = lake.committer("clean")

    def route(batch: DataFrame, batch_id: int) -> None:
        if committer.is_committed(batch_id):
            return
        batch = batch.persist()
        msg.quarantined(batch).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        good = msg.decoded(batch).where(~F.col("malformed"))
        committer.commit(conform(good), batch_id)
        batch.unpersist()

    query = (
        stream.file_messages(spark, lake.topic, max_segments_per_trigger=4).writeStream.foreachBatch(route)
        .option("checkpointLocation", lake.checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(quarantine).drop("batch")
