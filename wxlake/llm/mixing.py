"""Mixing sources to target weights by systematic sampling.

Each source has a target number of words. A document's expected number of copies
is its source's target over the source's words. Along the source's documents,
ordered by length, these expectations are summed up from one random offset, and
a document is emitted once for each integer that the sum passes at it. Because
short and long documents alternate evenly along that order, the words taken come
within about one long document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from wxlake.llm.common import SPACE, documents, staged

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0


def word_count(text):
    return F.coalesce(F.size(F.filter(F.split(text, SPACE), lambda w: w != "")).cast("long"), F.lit(0))


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Targets for a table of one row per ``source`` with its ``source_size``.

    The sources, by code point with null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. None gets over ``most`` times its size; the excess
    goes to the others by weight. Sources that reach their limit first are those
    with the least size for their weight, so one pass in that order settles it.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.select("*", (left / heavy).alias("level"), F.row_number().over(order).alias("place"))
    limit = most * F.col("source_size")
    free = F.when(F.col("level") * F.col("weight") < limit, F.struct("place", "level"))
    return levels.select("source", "source_size", "weight", F.min(free).over(everything)["level"].alias("level")).select(
        "source", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit).cast("double").alias("target")
    )


def planned_copies(docs: DataFrame, size=None, seed: int = 7, **mix) -> DataFrame:
    """Each row of ``docs``, as struct ``doc``, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` needs ``doc_id``, ``source`` and whatever ``size`` is computed from (by
    default the words of ``text``); it may have any other columns. A null text has
    no words, and a null source is a source of its own. Documents without words get
    copies as others do, at no cost. Equal rows each count. A rerun on the same rows
    takes the same copies of each length. An empty table gives no rows.
    """
    ordered = staged(
        docs.select(F.struct("*").alias("doc"), (word_count(F.col("text")) if size is None else size).alias("size"))
        .repartitionByRange("doc.source", "size", "doc.doc_id").sortWithinPartitions("doc.source", "size", "doc.doc_id")
        .withColumn("at", F.monotonically_increasing_id()),
        "mix",
    ).withColumn("part", F.shiftright("at", 33))
    runs = ordered.groupBy(F.col("doc.source").alias("source"), "part").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.sum("size").alias("words")
    )
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), **mix)
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("r").join(
        targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))
    ).select(
        "r.source", "part", "first", "before", "source_size", "target",
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"),
        (F.pmod(F.xxhash64(F.lit(seed), "r.source"), F.lit(1 << 20)) / (1 << 20)).alias("offset"),
    )
    rank = F.col("at") - F.col("first") + F.col("before")
    passed = lambda n: F.floor(n * F.col("rate") + F.col("offset"))
    same_run = F.col("o.doc.source").eqNullSafe(F.col("p.source")) & (F.col("o.part") == F.col("p.part"))
    return ordered.alias("o").join(placed.alias("p"), same_run).select(
        "doc", "size", "source_size", "target", (passed(rank + 1) - passed(rank)).alias("copies")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    taken = planned_copies(docs, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.expr("sequence(1, copies)"))).select("doc.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    docs = documents(spark, data_dir).select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return planned_copies(docs, F.col("words")).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "doc.source", "copies"
    )
