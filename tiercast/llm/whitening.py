"""Whiten embeddings: centre them and give their leading principal components unit variance.

The rows become blocks of a distributed matrix. Its product with its own transpose is the scatter
matrix, which is as small as one vector squared and is decomposed on the driver; a product of the
blocks with the whitening matrix then projects every row. Copies of a vector count once when the
centre and the components are fitted, so large groups of copies don't pull them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.row_numbers import number_rows
from tiercast.session import materialize
from tiercast.sources.tables import read_table

BLOCK_ROWS = 1024
# Components with less than this share of the largest variance are rounding noise, not directions.
NOISE = 1e-12


def blocks_of(rows: DataFrame, n_rows: int, dims: int) -> BlockMatrix:
    """A distributed matrix of rows (number long, centred array<double>); absent numbers are zero rows.
    A product reads the blocks several times, so they are kept once laid out."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("number", array_to_vector("centred").alias("vector")),
                                                 "vector")
    return IndexedRowMatrix(vectors, n_rows, dims).toBlockMatrix(BLOCK_ROWS, dims).persist(
        StorageLevel.MEMORY_AND_DISK)


def scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The product of the transposed matrix with itself. All blocks add to one small result, so
    they are multiplied in `splits` groups before the sums meet; only the Java method takes that."""
    flipped = matrix.transpose()
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, flipped.rowsPerBlock, flipped.colsPerBlock).toLocalMatrix().toArray()


def column_sums(vectors: DataFrame, dims: int) -> list[int]:
    """Exact sums of each entry of `x`; every task adds up its own rows first."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(dims, dtype=np.int64)
        for batch in batches:
            total += batch.column("x").flatten().to_numpy().reshape(-1, dims).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dims), pa.int32()), pa.array(total)], ["entry", "part"])

    found = vectors.select("x").mapInArrow(sums, "entry int, part long").groupBy("entry").agg(F.sum("part").alias("s"))
    return [r["s"] for r in found.orderBy("entry").collect()]


def with_deviation(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    """`rows` with `centred`, x - sums/n, and `deviation`, the sum of (n*x - sums)^2, exact; null past 64 bits."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = batch.column("x").flatten().to_numpy().reshape(-1, len(sums)) * n - np.array(sums)
            if len(sums) * max(int(np.abs(away).max(initial=0)), 1) ** 2 < 1 << 63:
                deviation = pa.array((away * away).sum(axis=1))
            else:
                exact = (away.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
            ends = pa.array(np.arange(batch.num_rows + 1) * len(sums), pa.int32())
            centred = pa.ListArray.from_arrays(ends, pa.array((away / n).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("number"), batch.column("first"), deviation, centred],
                                             ["number", "first", "deviation", "centred"])

    return rows.select("number", "first", "x").mapInArrow(
        measure, "number long, first boolean, deviation long, centred array<double>")


def whiten(rows: DataFrame, vector: str, components: int = 4) -> DataFrame:
    """All columns of `rows` but `vector`, in a struct `row`, once for each of the leading components,
    numbered from 1: component, n, deviation, whitened, explained, identity_error.

    Vectors hold whole numbers. `n` is the number of distinct vectors, which alone are fitted;
    `whitened` is the row's coordinate, in units of the component's standard deviation; `explained`
    the component's share of all variance; `identity_error` the largest difference between the
    covariance of the whitened distinct vectors and the identity matrix. Rows with a null vector
    or one of another length than most are left out. Fewer components come back if the vectors
    span fewer; none, and so no rows, if they are all equal or the table is empty.
    """
    spark = rows.sparkSession
    lengths = rows.where(F.size(vector) > 0).groupBy(F.size(vector).alias("dims")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual["dims"] if usual else 1
    numbered = number_rows(rows.where(F.size(vector) == dims).select(
        F.struct(*[c for c in rows.columns if c != vector]).alias("row"),
        F.col(vector).cast("array<long>").alias("x")))
    first = numbered.groupBy("x").agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    marked = materialize(numbered.join(first, "number", "left")
                         .withColumn("first", F.coalesce("first", F.lit(False))), "vectors")
    fitted = marked.where("first")
    total, n = marked.count(), fitted.count()
    shape = ("component int, n long, deviation long, whitened double, explained double, identity_error double")
    if n < 2:
        return marked.select("row", F.from_json(F.lit("{}"), shape).alias("_")).select("row", "_.*").limit(0)
    centred = materialize(with_deviation(marked, n, column_sums(fitted, dims)), "centred_vectors")
    splits = max(1, min(-(-total // BLOCK_ROWS), spark.sparkContext.defaultParallelism))
    covariance = scatter(blocks_of(centred.where("first"), total, dims), splits) / n
    values, vectors = np.linalg.eigh(covariance)
    kept = [i for i in np.argsort(-values)[:components] if values[i] > NOISE * values.max()]
    basis = vectors[:, kept] / np.sqrt(values[kept])
    share = values[kept] / np.trace(covariance)
    right = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(dims, len(kept), basis.ravel(order="F").tolist()))], 1), dims, len(kept))
    projected = blocks_of(centred, total, dims).multiply(right).toIndexedRowMatrix()
    coordinates = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        F.col("index").alias("number"), vector_to_array("vector").alias("whitened"))
    done = materialize(marked.select("number", "row").join(centred.select("number", "first", "deviation"), "number")
                       .join(coordinates, "number"), "whitened_vectors")
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    moments = done.where("first").agg(*[F.avg(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(m - (i == j)) for m, (i, j) in zip(moments, pairs))
    return done.select("row", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "row", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, share.tolist()))[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, in steps of 1/256; rows with null or
    non-finite entries are left out."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("c"))
    finite = F.forall("c", lambda e: F.coalesce(F.abs(e) < float("inf"), F.lit(False)))
    steps = F.transform("c", lambda e: F.floor(e * 256).cast("long"))
    return whiten(rows.where(finite).select("vec_id", steps.alias("steps")), "steps").select(
        "row.vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
