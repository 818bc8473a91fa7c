"""Exact duplicates by naming blocks of text with integers.

Every text is cut into blocks of a fixed number of bytes. Sorting the distinct
blocks gives each an integer name. Adjacent names are then paired and the
distinct pairs named the same way, which halves the names of a text each time,
until one is left. Two texts have the same number of halvings and the same last
name exactly when they are equal: names stand for whole blocks, not for digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wxlake.llm.common import documents, folded, staged

BLOCK_BYTES = 4096


def _blocks(text: str, size: int) -> Column:
    return F.expr(
        f"transform(sequence(0, greatest(0, (length({text}) - 1) div {size})), "
        f"i -> substring({text}, i * {size} + 1, {size}))"
    )


def _handle(block: Column, seed: int) -> list[Column]:
    """Sixteen bytes by which a block's occurrences find its name."""
    return [F.xxhash64(F.lit(seed), block).alias("h1"), F.xxhash64(block, F.lit(seed)).alias("h2")]


def _named(keys: DataFrame) -> DataFrame:
    """The distinct rows of ``keys`` with an integer ``name``, increasing in sorted order within a partition."""
    return keys.distinct().sortWithinPartitions(*keys.columns).withColumn("name", F.monotonically_increasing_id())


def _block_names(texts: DataFrame, size: int, seed: int = 0) -> tuple[DataFrame, int]:
    """(h1, h2, name) of every distinct block, and the seed under which no two blocks share a handle."""
    blocks = _named(texts.select(F.explode(_blocks("bytes", size)).alias("block")))
    names = staged(blocks.select(*_handle(F.col("block"), seed), "name"), "block-names")
    shared = names.groupBy("h1", "h2").count().where("count > 1")
    return (names, seed) if shared.isEmpty() else _block_names(texts, size, seed + 1)


def name_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per row of ``docs``: which equal text stays, and the text's identity.

    Texts are equal when they agree after A-Z are lower-cased; a null text is
    empty, and empty texts equal each other. Of equal texts the row with the
    largest key stays. A null key ranks lowest; if a key repeats, one of its rows
    stays. Other columns of ``docs`` are ignored. An empty table gives no rows.

    Returns the key, ``keep_<key>``, ``group_size``, ``kept``, ``text_sha256``,
    and the identity (``halvings``, ``name``).
    """
    source = docs.select(F.col(key).alias("key"), folded(F.col(text)).cast("binary").alias("bytes"))
    names, seed = _block_names(source, block_bytes)
    rows = staged(
        source.select(
            F.monotonically_increasing_id().alias("row"), "key", F.sha2("bytes", 256).alias("text_sha256"),
            F.transform(_blocks("bytes", block_bytes), lambda b: F.struct(*_handle(b, seed))).alias("blocks"),
        ),
        "block-rows",
    )
    level = staged(
        rows.select("row", F.size("blocks").alias("parts"), F.posexplode("blocks").alias("at", "b"))
        .select("row", "parts", "at", "b.*").join(names, ["h1", "h2"]).select("row", "parts", "at", "name"),
        "names",
    )
    longest = level.agg(F.max("parts")).first()[0] or 1
    found = level.where("parts = 1").select("row", F.lit(0).alias("halvings"), "name")
    for halvings in range(1, (longest - 1).bit_length() + 1):
        pairs = (
            level.where("parts > 1").groupBy("row", F.expr("at div 2").alias("at"))
            .agg(
                F.expr("(max(parts) + 1) div 2").alias("parts"),
                F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        level = staged(
            pairs.join(_named(pairs.select("left", "right")), ["left", "right"]).select("row", "parts", "at", "name"), "names"
        )
        found = found.unionByName(level.where("parts = 1").select("row", F.lit(halvings).alias("halvings"), "name"))
    identified = staged(rows.select("row", "key", "text_sha256").join(found, "row"), "identities")
    groups = identified.groupBy("halvings", "name").agg(
        F.max(F.struct("key", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return identified.join(groups, ["halvings", "name"]).select(
        F.col("key").alias(key), F.col("keep.key").alias(f"keep_{key}"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "halvings", "name",
    )


def duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Every document with the equal one that stays and the size of its group."""
    return name_documents(documents(spark, data_dir)).withColumnRenamed("keep_doc_id", "keep_id")


#: The same decisions from whole texts compared as they are.
DUPLICATE_DOCUMENTS_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM t WINDOW same AS (PARTITION BY folded)
"""
