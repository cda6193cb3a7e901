"""Whitening of embeddings with distributed block matrices.

Centred vectors become the rows of a matrix that is cut into blocks over the cluster.  The
product with its transpose gives the scatter matrix, which is as small as the vectors are
short.  Its eigenvectors, scaled, form the whitening matrix, and one more block product
projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.components import staged

ROWS_PER_BLOCK = 4096
# Directions with a smaller share of the variance are rounding noise, which can't be scaled to one.
LEAST_SHARE = 1e-13


@dataclass
class Whitened:
    """The projected rows (the id, ``vector`` as it came in, ``whitened``) and how they were made."""

    rows: DataFrame
    n: int
    sums: list
    explained: list[float]
    identity_error: float | None


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    fine = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                    & (F.abs(x.cast("double")) < float("inf")))
    return vectors.where(fine & (F.size(vector_col) > 0))


def _numbered(rows: DataFrame) -> DataFrame:
    """Write the rows down with an ``index`` from 0 without gaps, counted task by task."""
    held = staged(rows.select("*", F.spark_partition_id().alias("task"),
                              F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")), "vectors")
    counts = held.groupBy("task").count().orderBy("task").collect()
    begin = np.cumsum([0] + [c["count"] for c in counts])
    offsets = held.sparkSession.createDataFrame(
        [(c["task"], int(b)) for c, b in zip(counts, begin, strict=False)], "task int, begin long")
    return held.join(offsets, "task").select("id", "vector", (F.col("begin") + F.col("at")).alias("index"))


def _blocks(rows: DataFrame, vector: str, n: int, width: int) -> BlockMatrix:
    """``index`` and a column of arrays as a matrix cut into blocks of whole rows."""
    rows = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(rows, n, width).toBlockMatrix(ROWS_PER_BLOCK, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix.

    The result is a single block, so Spark would bring all rows to one task.  Splitting the
    middle dimension lets every group of blocks add up its own part first.
    """
    splits = -(-matrix.numRows() // ROWS_PER_BLOCK)
    left, right = (m._java_matrix_wrapper._java_model for m in (matrix.transpose(), matrix))
    product = BlockMatrix(left.multiply(right, splits), matrix.numCols(), matrix.numCols())
    return product.toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str, vector_col: str, components: int = 32) -> Whitened:
    """Project vectors on their first principal components, each scaled to variance one.

    Components are numbered by falling variance; ``explained`` holds their shares of the
    total.  Directions without variance can't be scaled and are left out, so there may be
    fewer components than asked for, or none.  ``identity_error`` is the largest difference
    between the covariance of the result and the identity matrix.

    Vectors that are null or empty, hold a null or non-finite entry, or have another length
    than most (the shorter one, if two are equally common) take no part.  Repeated rows
    count as often as they occur.  Whole-number vectors are summed exactly.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        empty = rows.select("id", "vector", F.lit(None).cast("array<double>").alias("whitened"))
        return Whitened(empty.withColumnRenamed("id", id_col), 0, [], [], None)
    width, n = lengths["width"], lengths["count"]
    rows = _numbered(rows.where(F.size("vector") == width))
    entries = rows.select(F.posexplode("vector").alias("place", "entry"))
    sums = [r["total"] for r in entries.groupBy("place").agg(F.sum("entry").alias("total")).orderBy("place").collect()]
    mean = F.array(*[F.lit(s / n) for s in sums])
    centred = rows.withColumn("centred", F.zip_with("vector", mean, lambda x, m: x.cast("double") - m))
    matrix = _blocks(centred, "centred", n, width)

    variance, directions = np.linalg.eigh(_scatter(matrix) / n)
    total = variance.sum()
    order = [i for i in np.argsort(-variance, kind="stable") if variance[i] > LEAST_SHARE * total][:components]
    if not order:
        none = rows.select("id", "vector", F.array().cast("array<double>").alias("whitened"))
        return Whitened(none.withColumnRenamed("id", id_col), n, sums, [], None)
    weights = directions[:, order] / np.sqrt(variance[order])
    projection = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(width, len(order), weights.ravel(order="F")))], 1), width, len(order), width, len(order))
    projected = matrix.multiply(projection).toIndexedRowMatrix()
    projected = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        "index", vector_to_array("vector").alias("whitened"))
    result = staged(rows.join(projected, "index"), "whitened")
    off = np.abs(_scatter(_blocks(result, "whitened", n, len(order))) / n - np.eye(len(order))).max()
    return Whitened(result.select(F.col("id").alias(id_col), "vector", "whitened"), n, sums,
                    (variance[order] / total).tolist(), float(off))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of all embeddings, on a grid of whole numbers.

    ``deviation`` is the exact squared distance of a vector to the mean, times n squared;
    NULL where it exceeds the range of a long.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    grid = F.transform("embedding", lambda c: F.floor(F.lit(64.0) * c.cast("double")) + 1_000_000)
    w = whiten(usable_vectors(vectors, "embedding").withColumn("grid", grid), "vec_id", "grid")
    sums = F.array(*[F.lit(s).cast("long") for s in w.sums]) if w.sums else F.array().cast("array<long>")
    apart = F.zip_with("vector", sums, lambda x, s: (x * w.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"),
                            lambda total, x: (total + x * x).cast("decimal(38,0)")).try_cast("long")
    shares = F.array(*[F.lit(e) for e in w.explained]) if w.explained else F.array().cast("array<double>")
    rows = w.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(w.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(w.identity_error).cast("double").alias("identity_error"))
