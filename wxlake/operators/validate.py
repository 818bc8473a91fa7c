"""File-level validation of landed station files.

A file loads only if its first non-blank line is a 10-field header that
starts with the marker. Within a loaded file, later header lines are
dropped, lines without exactly 10 fields are rejected, and a run of 100
consecutive rejects aborts the rest of the file.

Line order matters for the abort rule. Instead of one window over a whole
file (one task per file), lines are cut into fixed blocks of ``line_no``;
every block is scanned in parallel, a tiny per-block summary is combined in
file order, and only per-file results come back to the lines. These are
written first, so the planner sees how small they are and sends them to the
lines; the text of the lines is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxlake import spec
from wxlake.functions.text import clean_line, is_blank, lstrip_ws, split_fields, strip_ws
from wxlake.sources.tables import staged

# Lines per block for the ordered run scan.
DEFAULT_BLOCK_LINES = 1 << 20


def with_fields(raw_lines: DataFrame) -> DataFrame:
    """Add the cleaned text, the quote-aware fields and their count."""
    clean = clean_line(F.col("line"))
    return (
        raw_lines.withColumn("clean", clean)
        .withColumn("fields", split_fields(F.col("clean")))
        .withColumn("field_count", F.size("fields").cast("int"))
    )


def split_raw_fields(raw_lines: DataFrame) -> DataFrame:
    """Every raw line split into its ';'-separated fields, quote-aware."""
    return with_fields(raw_lines.select("file_name", "line_no", "line")).select(
        "file_name", "line_no", "field_count", "fields"
    )


def header_lines(raw_lines: DataFrame) -> DataFrame:
    """The header line of each file: its first line that is not blank after
    removing a BOM, a carriage return and white space."""
    nonblank = raw_lines.select("file_name", "line_no", "line").where(
        ~is_blank(clean_line(F.col("line")))
    )
    # Numbers alone are aggregated by hash; with the text, Spark would sort all lines.
    first = nonblank.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return nonblank.join(F.broadcast(first), ["file_name", "line_no"]).groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"), F.min("line").alias("header_line")
    )


def check_headers(files: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Accept or skip each file of ``files`` (one ``file_name`` column).

    reason: 'empty' (no non-blank line), 'wrong_width' (header does not split
    into exactly 10 ';' parts, no quote handling), 'wrong_marker' (first part
    without leading white space is not the marker) or null when accepted.
    """
    h = header_lines(raw_lines)
    parts = F.split(clean_line(F.col("header_line")), spec.DELIMITER, -1)
    n = F.size(parts)
    reason = (
        F.when(F.col("header_line").isNull(), "empty")
        .when(n != spec.FIELD_COUNT, "wrong_width")
        .when(lstrip_ws(F.get(parts, 0)) != spec.HEADER_MARKER, "wrong_marker")
    )
    return (
        files.select("file_name").join(h, "file_name", "left")
        .select(
            "file_name",
            reason.isNull().alias("accepted"),
            reason.alias("reason"),
            F.when(F.col("header_line").isNotNull(), n).cast("int").alias("header_fields"),
            "header_line_no",
        )
    )


def manifest_files(manifest: DataFrame, source_files: DataFrame) -> DataFrame:
    """Requested files that exist at the source (exact names)."""
    return manifest.select("file_name").join(
        source_files.select("file_name"), "file_name", "left_semi"
    )


def classify_lines(raw_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Lines of accepted files with their role.

    kind: 'before' (blank lines ahead of the header), 'header' (the leading
    header or a later line whose trimmed first field is the marker),
    'reject' (not exactly 10 fields) or 'accepted'.
    """
    accepted = headers.where("accepted").select("file_name", "header_line_no")
    lines = with_fields(raw_lines).join(accepted, "file_name")
    first = strip_ws(F.get(F.col("fields"), 0))
    kind = (
        F.when(F.col("line_no") < F.col("header_line_no"), "before")
        .when(F.col("line_no") == F.col("header_line_no"), "header")
        .when(first == spec.HEADER_MARKER, "header")
        .when(F.col("field_count") != spec.FIELD_COUNT, "reject")
        .otherwise("accepted")
    )
    return lines.withColumn("kind", kind).withColumn(
        "is_leading", F.col("line_no") == F.col("header_line_no")
    )


def run_guard(classified: DataFrame, limit: int = spec.BAD_RUN_LIMIT,
              block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Per accepted file: the line where the reject run first reaches
    ``limit`` (null if never) and the longest run up to there.

    A reject adds one to the run, an accepted line resets it, header lines
    leave it unchanged.
    """
    walk = classified.where(F.col("line_no") > F.col("header_line_no")).select(
        "file_name",
        "line_no",
        (F.col("line_no") / F.lit(block_lines)).cast("long").alias("block"),
        (F.col("kind") == "reject").cast("int").alias("rej"),
        (F.col("kind") == "accepted").alias("acc"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    scanned = walk.withColumn("cum_rej", F.sum("rej").over(in_block)).withColumn(
        "acc_cum", F.last(F.when(F.col("acc"), F.col("cum_rej")), ignorenulls=True).over(in_block)
    )
    # Per block: rejects in total and the reject count at its last accepted line.
    blocks = scanned.groupBy("file_name", "block").agg(
        F.sum("rej").alias("rej_total"),
        F.max(F.when(F.col("acc"), F.col("cum_rej"))).alias("last_acc_cum"),
    )
    by_file = Window.partitionBy("file_name").orderBy("block")
    cum = F.sum("rej_total").over(by_file.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    blocks = blocks.withColumn("cum_incl", cum).withColumn(
        "anchor", F.when(F.col("last_acc_cum").isNotNull(),
                         F.col("cum_incl") - F.col("rej_total") + F.col("last_acc_cum"))
    )
    prior_anchor = F.last("anchor", ignorenulls=True).over(
        by_file.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = blocks.select(
        "file_name", "block",
        (F.col("cum_incl") - F.col("rej_total") - F.coalesce(prior_anchor, F.lit(0))).alias("incoming"),
    )
    runs = scanned.join(blocks, ["file_name", "block"]).withColumn(
        "run",
        F.when(F.col("acc_cum").isNotNull(), F.col("cum_rej") - F.col("acc_cum"))
        .otherwise(F.col("incoming") + F.col("cum_rej")),
    )
    return runs.groupBy("file_name").agg(
        F.min(F.when(F.col("run") >= limit, F.col("line_no"))).alias("abort_line_no"),
        F.least(F.max("run"), F.lit(limit)).cast("int").alias("longest_run"),
    )


def guard_report(headers: DataFrame, classified: DataFrame, **kw) -> DataFrame:
    """bad_run_guard: one row per accepted file."""
    runs = run_guard(classified, **kw)
    return (
        headers.where("accepted").select("file_name")
        .join(runs, "file_name", "left")
        .select(
            "file_name",
            F.when(F.col("abort_line_no").isNotNull(), "aborted").otherwise("completed").alias("status"),
            "abort_line_no",
            F.coalesce("longest_run", F.lit(0)).cast("int").alias("longest_run"),
        )
    )


def _before_abort(runs: DataFrame) -> Column:
    return F.col("abort_line_no").isNull() | (F.col("line_no") <= F.col("abort_line_no"))


def validated_lines(raw_lines: DataFrame, headers: DataFrame, **kw) -> DataFrame:
    """Classified lines of accepted files with the file's abort line attached."""
    classified = classify_lines(raw_lines, headers)
    runs = staged(run_guard(classified, **kw).select("file_name", "abort_line_no"), "abort-lines")
    return classified.join(runs, "file_name", "left")


def validated(raw_lines: DataFrame, files: DataFrame | None = None, **kw) -> tuple[DataFrame, DataFrame]:
    """The header check of ``files`` (by default all files with lines) and their classified lines.

    Files without lines are reported as empty. Everything about whole files is
    settled here once; each further use of the lines is one pass over them.
    """
    files = raw_lines.select("file_name").distinct() if files is None else files
    headers = staged(check_headers(files, raw_lines), "headers")
    return headers, validated_lines(raw_lines, headers, **kw)


def header_rows_dropped(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("kind") == "header") & _before_abort(lines)).select(
        "file_name", "line_no", "is_leading", "field_count"
    )


def raw_line_rejects(lines: DataFrame) -> DataFrame:
    reason = F.when(is_blank(F.regexp_replace("line", r"\r\z", "")), "blank").otherwise("wrong_width")
    return lines.where((F.col("kind") == "reject") & _before_abort(lines)).select(
        "file_name", "line_no", "field_count", reason.alias("reason"), "line"
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines that become records: accepted and ahead of any abort."""
    return lines.where((F.col("kind") == "accepted") & _before_abort(lines))


def ingest_counts(headers: DataFrame, raw_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: headers, rejected, accepted and ignored line counts and status."""
    after = F.col("abort_line_no").isNotNull() & (F.col("line_no") > F.col("abort_line_no"))
    per_file = lines.groupBy("file_name").agg(
        F.count_if(~after & (F.col("kind") == "header")).alias("headers"),
        F.count_if(~after & (F.col("kind") == "reject")).alias("rejected"),
        F.count_if(~after & F.col("kind").isin("accepted", "before")).alias("accepted_lines"),
        F.count_if(after).alias("ignored"),
        F.min("abort_line_no").alias("abort_line_no"),
    )
    totals = raw_lines.groupBy("file_name").agg(F.count("*").alias("line_count"))
    return (
        headers.select("file_name", "accepted").alias("h")
        .join(per_file, "file_name", "left")
        .join(totals, "file_name", "left")
        .select(
            "file_name",
            F.when(~F.col("h.accepted"), "skipped")
            .when(F.col("abort_line_no").isNotNull(), "aborted")
            .otherwise("completed").alias("status"),
            F.when(F.col("h.accepted"), F.col("headers")).otherwise(0).cast("long").alias("headers"),
            F.when(F.col("h.accepted"), F.col("rejected")).otherwise(0).cast("long").alias("rejected"),
            F.when(F.col("h.accepted"), F.col("accepted_lines")).otherwise(0).cast("long").alias("accepted"),
            F.when(F.col("h.accepted"), F.col("ignored"))
            .otherwise(F.coalesce("line_count", F.lit(0))).cast("long").alias("ignored"),
        )
    )
