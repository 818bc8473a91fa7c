"""Whitening of embeddings: coordinates that are uncorrelated and vary by one.

Entries are taken in steps of 1/256, as whole numbers, so sums are exact and the same
however rows are dealt. Centred rows form an MLlib BlockMatrix. Its transpose times
itself is the scatter of the vectors, whose eigenvectors the driver finds, as it has only
as many rows as a vector has entries. A second product projects the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window, functions as F

from wxlake.llm.common import staged
from wxlake.sources.tables import read_table

#: Steps between two whole numbers.
SCALE = 256
#: Vectors in a block of the matrix.
BLOCK_ROWS = 1024
#: Directions that vary less than this share of the widest are constant but for rounding.
FLAT = 1e-12
RESULT = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def in_steps(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with the whole numbers ``x``, without rows whose vector is null or has entries that are null or not finite."""
    usable = F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vectors.where(usable).withColumn("x", F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _indexed(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written down with ``index``, which counts from 0 without gaps."""
    rows = staged(rows.withColumn("mark", F.monotonically_increasing_id()), purpose)
    task, place = F.shiftright("mark", 33), F.col("mark").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return rows.withColumn("task", task).join(starts, "task").withColumn("index", F.col("start") + place).drop("task", "start", "mark")


def _blocks(rows: DataFrame, mean: np.ndarray) -> BlockMatrix:
    """Centred rows as a matrix in blocks that are as wide as a vector."""
    middle = F.array(*map(F.lit, mean.tolist()))
    centred = rows.select("index", array_to_vector(F.zip_with("x", middle, lambda x, m: x - m)).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector")).toBlockMatrix(BLOCK_ROWS, len(mean))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose of ``blocks`` times itself.

    MLlib gathers all blocks in one task per block of the product unless told to split the
    inner dimension, an argument that only its JVM method has. Here each split takes 64 blocks.
    """
    splits = 1 + blocks.numRowBlocks // 64
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _projected(blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    local = Matrices.dense(*matrix.shape, matrix.ravel("F"))
    spark_context = blocks.blocks.context
    return blocks.multiply(BlockMatrix(spark_context.parallelize([((0, 0), local)], 1), *matrix.shape))


def whitened(vectors: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """For every usable row of ``vectors`` and each of the first ``components``, the row's whitened coordinate.

    Components are unit eigenvectors of the covariance of all different vectors, numbered from 1 by falling
    variance; the sign is arbitrary but the same for all rows. ``n`` counts the different vectors, ``explained`` is the
    component's share of the variance, ``deviation`` the row's squared distance from the mean times n squared, and
    ``identity_error`` how far the covariance of the whitened vectors is from the identity. Directions without variance
    have no component, so a single vector gives no rows, nor does an empty table. Rows are left out if their vector is
    null, or an entry is null or not finite; vectors of different lengths raise an error. Equal rows get equal
    coordinates. Other columns pass through, without those that the result adds.
    """
    added = [f.split()[0] for f in RESULT.replace("(38,0)", "").split(", ")]
    given = vectors.drop(*added)
    rows = _indexed(in_steps(given.select(F.struct("*").alias("row"), F.col(vector).alias("vector")), "vector").drop("vector"), "vectors")
    fitted = _indexed(rows.select("x").distinct(), "different-vectors")
    sums = fitted.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("place").collect()
    n = sums[0].n if sums else 0
    if any(s.n != n for s in sums):
        raise ValueError("vectors have different lengths")
    coordinates = given.sparkSession.createDataFrame([], "index bigint, y array<double>")
    variance = explained = np.zeros(0)
    error = 0.0
    if n > 1:
        mean = np.array([s.sum / n for s in sums])
        blocks = _blocks(fitted, mean)
        variance, directions = np.linalg.eigh(_scatter(blocks) / n)
        variance, directions = variance[::-1], directions[:, ::-1]
        explained = variance / variance.sum() if variance.sum() else variance
        kept = np.flatnonzero(variance[:components] > FLAT * variance[0])
        variance, matrix = variance[kept], directions[:, kept] / np.sqrt(variance[kept])
    if len(variance):
        error = float(np.abs(_scatter(_projected(blocks, matrix)) / n - np.eye(len(kept))).max())
        projected = _projected(_blocks(rows, mean), matrix).toIndexedRowMatrix().rows
        coordinates = projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF(coordinates.schema)
    total = F.array(*(F.lit(s.sum) for s in sums)) if sums else F.array().cast("array<bigint>")
    big = lambda c: c.cast("decimal(38,0)")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0).cast("bigint"), lambda s, v: s + v)
    squares = sum(int(s.sum) ** 2 for s in sums)
    deviation = F.expr("CAST(n * CAST(n * own AS DECIMAL(38,0)) - 2 * CAST(n * along AS DECIMAL(38,0)) + all AS DECIMAL(38,0))")
    measured = rows.join(coordinates, "index").select(
        "row", "y", big(F.lit(n)).alias("n"), big(dot("x", "x")).alias("own"), big(dot("x", total)).alias("along"), F.lit(str(squares)).cast("decimal(38,0)").alias("all"))
    shares = F.array(*map(F.lit, explained[:components].tolist())).cast("array<double>")
    return measured.select("row", F.col("n").cast("bigint").alias("count"), deviation.alias("deviation"), F.posexplode("y").alias("k", "whitened")).select(
        "row.*", (F.col("k") + 1).cast("int").alias("component"), F.col("count").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    found = whitened(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return found.select("vec_id", "component", "n", F.col("deviation").cast("bigint").alias("deviation"), "whitened", "explained", "identity_error")
