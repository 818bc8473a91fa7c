"""What several corpus operators share: column rules and staged tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F, types as T

from wxlake.sources.tables import read_table, work_dir

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
#: Keys are marked in at most so many rows of 64 bits, a few megabytes.
MARK_ROWS = 1 << 17


def folded(text: Column) -> Column:
    """``text`` with A-Z in lower case and other letters as they are; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from these files, so a lost executor costs no more
    than the step at hand, and values such as generated ids stay fixed.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``rows`` whose ``key`` may be among ``keys``, and those whose key surely is not.

    Every task gets a table of bounded size with a bit for each key's hash. So when few
    rows have a partner, only these and some others need to be shuffled for a join.
    """
    place, bit = F.pmod(F.xxhash64(key), F.lit(MARK_ROWS)), F.shiftrightunsigned(F.xxhash64(key), 58).cast("int")
    marks = keys.select(place.alias("place"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mark"))
    marks = marks.groupBy("place").agg(F.bit_or("mark").alias("marks"))
    marked = rows.withColumn("place", place).join(F.broadcast(marks), "place", "left")
    there = F.coalesce(F.getbit("marks", bit), F.lit(0)) == 1
    return marked.where(there).select(*rows.columns), marked.where(~there).select(*rows.columns)


def without(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not in ``dropped``. Most rows are not shuffled if few are dropped."""
    unsure, stay = split_by(rows, dropped, key)
    return unsure.join(dropped, key, "left_anti").unionByName(stay)


def extended(schema: T.StructType, more: str) -> T.StructType:
    """``schema`` followed by the fields of the DDL text ``more``."""
    return T.StructType([*schema, *T.StructType.fromDDL(more)])


def documents(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
