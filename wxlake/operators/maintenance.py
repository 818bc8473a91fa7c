"""Table upkeep on real storage: listing, small-file compaction, duplicate
removal and catalog statistics.

Rewrites follow one pattern: write the new files to a staging folder, check
the staged row counts against the source, list the file moves in ``_swaps``,
then carry them out (old partition folders go below a hidden ``_retired`` one) and refresh
the table. A swap that was cut short is finished before the next one.
Only partition keys and per-partition reports are collected to the driver.
"""

from __future__ import annotations

import json
import math
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.operators import storage
from wxlake.operators import table as tbl
from wxlake.sources.fs import Files

KEYS = list(spec.PARTITION_KEYS)


def storage_listing(spark: SparkSession, location: str) -> DataFrame:
    """Recursive listing of the table folder: path, size_bytes, modified_at.

    The binary-file source lists files without reading them when only the
    path, length and time are selected.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select(F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )


#: Characters that Spark writes as %XX in partition directories.
_ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def partition_dir(key: tuple) -> str:
    """The directory of a partition below its table, as Spark names it."""
    parts = []
    for name, value in zip(KEYS, key):
        text = spec.NULL_PARTITION_DIR if value is None else _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", str(value))
        parts.append(f"{name}={text}")
    return "/".join(parts)


_NULL_TOKEN = "\u0000"


def _key_text(values) -> str:
    return "\u0001".join(_NULL_TOKEN if v is None else str(v) for v in values)


def _partition_text():
    return F.concat_ws("\u0001", *[F.coalesce(F.col(k).cast("string"), F.lit(_NULL_TOKEN)) for k in KEYS])


def in_partitions(keys: list):
    """Rows of the listed partitions. The test is over partition columns
    only, so the scan prunes every other partition directory."""
    return _partition_text().isin([_key_text(k) for k in keys])


def finish_swaps(spark: SparkSession, table: str, location: str) -> int:
    """Carry out every listed swap of files that is not marked as done."""
    files = Files(spark)
    finished = 0
    listed = set(files.glob(f"{location}/_swaps/*.json*"))
    for path in sorted(p for p in listed if p.endswith(".json") and f"{p}.done" not in listed):
        swap = json.loads(files.read_text(path))
        files.move_all(swap["retire"])
        files.move_all(swap["publish"])
        tbl.register_partitions(spark, table, swap["partitions"])
        files.touch(f"{path}.done")
        finished += 1
    if finished:
        spark.catalog.refreshTable(table)
    return finished


def open_batches(spark: SparkSession, location: str) -> list[str]:
    """Stream batches that have begun to enter the table and are not committed."""
    files = Files(spark)
    begun = {p.rsplit("/", 2)[1] for p in files.glob(f"{location}/_staging/*/moves.json")}
    return sorted(begun - {p.rsplit("/", 1)[1] for p in files.glob(f"{location}/_commits/*")})


#: With more partitions than this to list, one listing of the whole table is quicker.
_LISTED_ALONE = 50


def _files_in(files: Files, location: str, keys: list) -> list[str]:
    """The files directly in the listed partitions, and maybe those of others."""
    if len(keys) <= _LISTED_ALONE:
        return [p for k in keys for p in files.glob(f"{location}/{partition_dir(k)}/*")]
    return files.glob(f"{location}/country_code=*/year=*/month=*/*")


def _by_dir(paths: list[str], root: str) -> dict[str, list[str]]:
    """Paths below ``root`` by their partition directory, the first three folders."""
    found = {}
    for path in paths:
        found.setdefault("/".join(path[len(root) + 1:].split("/", 3)[:3]), []).append(path)
    return found


def rewrite_partitions(spark: SparkSession, table: str, location: str, keys: list, rows: DataFrame,
                       single_file: bool = False, pieces: str | None = None) -> dict:
    """Replace the files of the listed partitions with ``rows``, which must
    hold exactly the new rows of those partitions. Returns staged row counts.

    ``single_file`` writes each partition as one file, by one task. ``pieces`` names
    a column of ``rows``, each value of which gets a file of its own in its partition."""
    files = Files(spark)
    location = files.qualify(location.rstrip("/"))
    if waiting := open_batches(spark, location):
        raise RuntimeError(f"stream batches are not committed yet: {', '.join(waiting)}")
    finish_swaps(spark, table, location)
    run = uuid.uuid4().hex[:10]
    staged = f"{location}/_staging/rewrite-{run}"
    retired = f"{location}/_retired/rewrite-{run}"
    # Kept until they are staged: opening the old files again would take as long as the first time.
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        got, new = _staged_rows(spark, rows, staged, single_file, pieces)
    finally:
        rows.unpersist()
    folders = [d for d in map(partition_dir, keys) if files.exists(f"{location}/{d}")]
    files.put(f"{location}/_swaps/{run}.json", json.dumps({
        "retire": [(f"{location}/{d}", f"{retired}/{d}") for d in folders],
        "publish": [(path, f"{location}/{d}/{path[len(staged) + len(d) + 2:].replace('/', '-')}") for d in map(partition_dir, keys) for path in new.get(d, ())],
        "partitions": [k for k in keys if k in got],
    }))
    finish_swaps(spark, table, location)
    return got


def _staged_rows(spark: SparkSession, rows: DataFrame, staged: str, single_file: bool, pieces: str | None) -> tuple[dict, dict]:
    """Write ``rows`` below ``staged``; returns the rows of each partition, checked against the source, and its files."""
    expected = {tuple(r[:3]): r[3] for r in rows.groupBy(*KEYS).count().collect()}
    if pieces:
        with tbl.many_writers(spark):
            rows.select(*spec.TABLE_COLUMNS, pieces).repartition(*KEYS, pieces).write.partitionBy(*KEYS, pieces).parquet(staged)
    elif single_file:
        with tbl.many_writers(spark):
            rows.select(*spec.TABLE_COLUMNS).repartition(*KEYS).write.partitionBy(*KEYS).parquet(staged)
    else:
        tbl.write_partitioned(rows, staged, mode="errorifexists")
    new_files = f"{pieces}=*/part-*" if pieces else "part-*"
    new = _by_dir(Files(spark).glob(f"{staged}/*/*/*/{new_files}"), staged)
    got = {
        tuple(r[:3]): r[3]
        for r in spark.read.schema(spec.TABLE_DDL).parquet(staged).groupBy(*KEYS).count().collect()
    } if new else {}
    if got != expected:
        raise RuntimeError("staged row counts differ from the source; table left unchanged")
    return got, new


def compact(spark: SparkSession, table: str, location: str, threshold: int = 10,
            cap: int | None = None) -> DataFrame:
    """Rewrite every partition with more than ``threshold`` files (worst
    first, at most ``cap``) as one file with the same rows.

    Returns country_code, year, month, files_before, files_after, row_count.
    """
    schema = "country_code STRING, year INT, month INT, files_before BIGINT, files_after BIGINT, row_count BIGINT"
    return spark.createDataFrame(_compact(spark, table, location, _candidates(spark, location, threshold, cap)), schema)


def _candidates(spark: SparkSession, location: str, threshold: int, cap: int | None = None) -> list[tuple]:
    """Key and file count of the partitions to compact, worst first."""
    cands = storage.compaction_candidates(storage_listing(spark, location), threshold, cap)
    return [((r.country_code, r.year, r.month), r.file_count) for r in cands.orderBy("rank").collect()]


def _compact(spark: SparkSession, table: str, location: str, picked: list[tuple]) -> list[tuple]:
    """Give each picked partition one file; returns its key, its files before and after, and its rows."""
    if not picked:
        return []
    keys, files = [k for k, _ in picked], Files(spark)
    location = files.qualify(location.rstrip("/"))
    rows = tbl.table_rows(spark, table).where(in_partitions(keys))
    counts = rewrite_partitions(spark, table, location, keys, rows, single_file=True)
    after = _by_dir([p for p in _files_in(files, location, keys) if p.rsplit("/", 1)[1][0] not in "_."], location)
    return [(*k, n, len(after.get(partition_dir(k), ())), counts.get(k, 0)) for k, n in picked]


def compact_to_size(spark: SparkSession, table: str, location: str, target: int = 32 << 20, listing: DataFrame | None = None) -> DataFrame:
    """Rewrite partitions with files far from ``target`` bytes, so that big ones keep several files of about that size.

    A partition is rewritten if it has a file of over 1.25 times the target, or more
    than one of under half of it; afterwards it has neither. Sizes come from
    ``listing`` if given, else from storage. As rows pack better in larger files, a
    partition may need another pass with fewer files.

    Returns country_code, year, month, files_before, files_after, row_count.
    """
    picked = storage.ill_sized_partitions(storage_listing(spark, location) if listing is None else listing, target).collect()
    before, rows_of = {tuple(r[:3]): r.file_count for r in picked}, {}
    keys = list(before)
    for _ in range(6):
        if not keys:
            break
        sizes = storage.partition_file_counts(storage_listing(spark, location)).where(in_partitions(keys))
        # Equal parts of at most 1.1 times the target are over half of it, with some room on both sides.
        parts = [(_key_text(r[:3]), n) for r in sizes.collect() if (n := math.ceil(r.total_bytes / (1.1 * target))) > 1]
        parts = F.broadcast(spark.createDataFrame(parts, "partition STRING, parts INT"))
        mark = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("mark")
        rows = spark.table(table).where(in_partitions(keys)).select(*spec.TABLE_COLUMNS, mark, _partition_text().alias("partition"))
        piece = F.pmod("mark", F.coalesce("parts", F.lit(1)))
        rows = rows.join(parts, "partition", "left").select(*spec.TABLE_COLUMNS, piece.alias("piece"))
        rows_of |= rewrite_partitions(spark, table, location, keys, rows, pieces="piece")
        again = storage.ill_sized_partitions(storage_listing(spark, location), target).where(in_partitions(keys))
        keys = [tuple(r[:3]) for r in again.collect()]
    if keys:
        raise RuntimeError(f"{len(keys)} partitions can't be cut into files of about {target} bytes")
    after = {tuple(r[:3]): r.file_count for r in storage.partition_file_counts(storage_listing(spark, location)).collect()} if before else {}
    return spark.createDataFrame(
        [(*k, n, after.get(k, 0), rows_of.get(k, 0)) for k, n in before.items()],
        "country_code STRING, year INT, month INT, files_before BIGINT, files_after BIGINT, row_count BIGINT",
    )


def compact_until_settled(spark: SparkSession, table: str, location: str, threshold: int = 10,
                          cap: int = 5) -> DataFrame:
    """Run capped compactions until no partition exceeds ``threshold`` files.

    A run counts the files of its own partitions again. The whole table is listed
    at the start and once the candidates run out, since others may have added files.
    """
    schema = "country_code STRING, year INT, month INT, run INT, files_before BIGINT, row_count BIGINT"
    done = []
    run = 0
    while waiting := _candidates(spark, location, threshold):
        for i in range(0, len(waiting), cap):
            run += 1
            out = _compact(spark, table, location, waiting[i:i + cap])
            if stuck := [r for r in out if r[4] > threshold]:
                raise RuntimeError(f"compaction left {len(stuck)} partitions with more than {threshold} files")
            done += [(*key, run, before, rows) for *key, before, _, rows in out]
    return spark.createDataFrame(done, schema)


def drop_duplicate_rows(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Rewrite only partitions holding exact repeated rows with their
    distinct rows; other partitions keep their files."""
    rows = tbl.table_rows(spark, table)
    repeats = rows.groupBy(*spec.TABLE_COLUMNS).count().where(F.col("count") > 1)
    keys = [tuple(r) for r in repeats.select(*KEYS).distinct().collect()]
    if keys:
        rewrite_partitions(spark, table, location, keys, rows.where(in_partitions(keys)).distinct())
    return tbl.table_rows(spark, table)


def analyze(spark: SparkSession, table: str) -> None:
    """Store statistics of the table, its columns and each partition in the catalog."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
    spark.sql(f"ANALYZE TABLE {table} PARTITION ({', '.join(KEYS)}) COMPUTE STATISTICS")


def register_found(spark: SparkSession, table: str, plan: DataFrame) -> int:
    """Add the partitions that a registration plan lists as missing; repeating it changes nothing."""
    return tbl.register_partitions(spark, table, tbl.partition_keys(plan.where("action = 'add'")))
