"""PCA whitening of embeddings on Spark's distributed block matrices.

The centred vectors are the rows of a tall ``BlockMatrix`` A. The scatter matrix is A^T A, which is
small enough to decompose on the driver, and A times the whitening matrix is the result.

``BlockMatrix`` partitions a product as a square grid. With a single block column, all of A would
be shuffled to one task for the scatter matrix, and to a few for the projection. The blocks of A
are therefore staggered over several block columns (lanes), so both products use a full grid.

Blocks are passed to and from the matrices as DataFrames, because ``BlockMatrix.blocks`` would
deserialize every entry into a Python object.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    size,
    split,
    struct,
    unwrap_udt,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from edgeloom.functions.rows import create_summary_df
from edgeloom.llm.tasks import working_name
from edgeloom.plans.joins import lookup_join
from edgeloom.plans.sizing import MAX_STEP_PARTITIONS, parallelism
from edgeloom.plans.storage import materialize, released_afterwards, tidy

BLOCK_BYTES = 4 * 2**20
MIN_BLOCK_ROWS = 256
# Larger entries could overflow the sum of squares.
MAX_ABS_ENTRY = 1e140

_MODEL_SCHEMA = """`rows` bigint, origin array<double>, shift array<double>,
    axes array<array<double>>, variances array<double>, total_variance double"""


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening transform fitted on ``rows`` vectors.

    The columns of ``axes`` are unit eigenvectors of the covariance, by descending ``variances``.
    The mean is ``origin + shift``, stored separately to preserve precision with a large offset.
    """

    rows: int
    origin: np.ndarray
    shift: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix to apply to centred row vectors."""
        return self.axes / np.sqrt(self.variances)


class WhiteningResult(NamedTuple):
    """The input rows with a ``whitened`` column, and the fitted ``model``."""

    rows: DataFrame
    model: WhiteningModel


@tidy
def whiten(
    vectors: DataFrame,
    components: int | None = None,
    column: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> WhiteningResult:
    """Add ``whitened``: the projection onto the top principal ``components``, with unit variance.

    Uses the population covariance of all valid rows. Zero-variance components are dropped, so a
    single row, or duplicates of one, yields empty vectors. Each axis is oriented so that its
    largest-magnitude entry is positive. Equal variances get arbitrary orthogonal axes.

    All rows are retained, and duplicates count each time. A row is excluded from the fit and gets
    a null ``whitened`` if its vector is null, empty or not of the most common length, or has an
    entry that is null, non-finite or above ``MAX_ABS_ENTRY`` in magnitude. Other columns pass
    through, including nulls, but an existing ``whitened`` column is overwritten. Empty input gives
    empty output and a model with no components.

    Each task holds a few blocks of about ``block_bytes``. The driver holds the covariance and a
    few numbers per block, so increase ``block_bytes`` for more than a terabyte of vectors.
    """
    if components is not None and components < 1:
        raise ValueError("there must be at least one component")
    blocks = _CentredBlocks(vectors, column, block_bytes)
    cov_matrix = blocks.covariance()
    variances, axes = np.linalg.eigh(cov_matrix)
    noise_floor = len(variances) * np.finfo(float).eps * variances.max(initial=0)
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    axes = axes[:, top_indices]
    axes *= np.where(axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1)
    mean = blocks.origin, blocks.shift
    model = WhiteningModel(
        blocks.rows, *mean, axes, variances[top_indices], cov_matrix.trace()
    )
    return WhiteningResult(blocks.times(model.matrix), model)


@tidy
def apply_whitening(
    vectors: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``whitened`` using a fitted ``model``; it is null for vectors of a different length."""
    return _CentredBlocks(vectors, column, block_bytes, model).times(model.matrix)


def write_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write ``model`` to Parquet at full precision. ``path`` must not already exist.

    Queries and new rows must be whitened with the same model as the rows they are compared with.
    """
    fields = tuple(np.asarray(value).tolist() for value in astuple(model))
    create_summary_df(spark, [fields], _MODEL_SCHEMA).write.parquet(path)


def read_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load the model that :func:`write_whitening` wrote to ``path``."""
    records = spark.read.schema(_MODEL_SCHEMA).parquet(path).take(2)
    if len(records) != 1 or None in tuple(records[0]):
        raise ValueError(f"{path} does not hold one whitening model")
    row_count, *arrays, total_variance = records[0]
    origin, shift, axes, variances = (np.array(values, float) for values in arrays)
    axes = axes.reshape(len(origin), len(variances))
    return WhiteningModel(row_count, origin, shift, axes, variances, total_variance)


def covariance(
    vectors: DataFrame, column: str = "embedding", block_bytes: int = BLOCK_BYTES
) -> np.ndarray:
    """Return the covariance of the vectors :func:`whiten` would use, or an empty matrix if none."""
    with released_afterwards():
        return _CentredBlocks(vectors, column, block_bytes).covariance()


class _CentredBlocks:
    """Valid vectors in materialized blocks, centred on their own mean or that of a ``model``."""

    def __init__(
        self,
        vectors: DataFrame,
        column: str,
        block_bytes: int,
        model: WhiteningModel | None = None,
    ):
        self.origin = model.origin if model else _find_reference_vector(vectors, column)
        self.shift = model.shift if model else np.zeros_like(self.origin)
        is_valid = _is_valid_vector(column) & (size(column) == len(self.origin))
        self._number = row_id_col = working_name("number")
        indexed_df = vectors.withColumn(
            row_id_col, when(is_valid, monotonically_increasing_id())
        )
        materialized = materialize(indexed_df, usable=count(row_id_col))
        self._table = materialized.frame
        self.rows = materialized.metrics["usable"]
        if not self.rows:
            return

        min_blocks = min(
            parallelism(vectors.sparkSession), math.ceil(self.rows / MIN_BLOCK_ROWS)
        )
        self._count = max(
            min_blocks, math.ceil(self.rows * self.origin.nbytes / block_bytes)
        )
        self._lanes = math.isqrt(min(self._count, MAX_STEP_PARTITIONS))
        valid_df = self._table.filter(isnotnull(row_id_col)).select(
            pmod(xxhash64(row_id_col), lit(self._count)).alias("block"),
            col(row_id_col).alias("number"),
            _subtract_vector(col(column).cast("array<double>"), self.origin).alias(
                "values"
            ),
        )
        if not model:
            self.shift = _sum_vectors(valid_df) / self.rows
        self._height = valid_df.groupBy("block").count().agg(F.max("count")).first()[0]
        grouped_df = (
            valid_df.repartition(min(self._count, MAX_STEP_PARTITIONS), "block")
            .withColumn("values", _subtract_vector(col("values"), self.shift))
            .groupBy("block")
            .agg(collect_list(struct("number", "values")).alias("held"))
        )
        # Pad the blocks to equal height with zero rows, which do not affect the products.
        padding = (
            f"array_repeat(0D, int({self._height} - size(held)) * {len(self.origin)})"
        )
        self._blocks = _to_dense_matrices(
            grouped_df.selectExpr(
                "block",
                "held.number AS numbers",
                f"flatten(held.values) || {padding} AS values",
            ),
            self._height,
            len(self.origin),
        )

    def covariance(self) -> np.ndarray:
        """Return the scatter matrix of the centred rows divided by the row count."""
        if not self.rows:
            return np.zeros((0, 0))
        left = self._staggered(f"block % {self._lanes}")
        right = self._staggered(f"block DIV {self._lanes} % {self._lanes}")
        # Each block of this product is the scatter matrix of the rows assigned to its lane pair.
        partial_scatters = _block_matrix_to_df(left.transpose().multiply(right))
        return _sum_vectors(partial_scatters).reshape(len(self.origin), -1) / self.rows

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Return the input with ``whitened`` set to each centred row multiplied by ``matrix``."""
        df = self._table
        row_id_col = self._number
        result_col = working_name("whitened")
        if not self.rows or not matrix.size:
            empty_vector = when(isnotnull(row_id_col), array().cast("array<double>"))
            return df.withColumn("whitened", empty_vector).drop(row_id_col)
        matrix_df = df.sparkSession.createDataFrame(
            pa.table({"values": [matrix.ravel()]})
        )
        replicated_df = matrix_df.selectExpr(
            f"explode(sequence(0L, {self._lanes - 1})) AS block", "values"
        )
        grid = self._lanes, self._lanes
        diagonal = _to_block_matrix(
            _to_dense_matrices(replicated_df, *matrix.shape),
            "block",
            matrix.shape,
            grid,
        )
        product_df = _block_matrix_to_df(
            self._staggered(f"block % {self._lanes}").multiply(diagonal)
        )

        width = matrix.shape[1]
        entry_sql = f"values[IF(isTransposed, r * {width} + c, c * {self._height} + r)]"
        vector_sql = f"transform(sequence(0, {width - 1}), c -> {entry_sql})"
        projected_df = product_df.join(self._blocks.drop("matrix"), "block").selectExpr(
            f"inline_outer(transform(numbers, (n, r) -> struct(n, {vector_sql}))) AS (n, vector)"
        )
        joined_df = lookup_join(
            df, projected_df.toDF(row_id_col, result_col), row_id_col, "left"
        )
        return materialize(
            joined_df.withColumn("whitened", col(result_col)).drop(
                row_id_col, result_col
            )
        ).frame

    def _staggered(self, lane_sql: str) -> BlockMatrix:
        blocks = self._blocks.drop("numbers").repartition(self._lanes**2, "block")
        block_shape = self._height, len(self.origin)
        return _to_block_matrix(
            blocks, lane_sql, block_shape, (self._count, self._lanes)
        )


def _to_dense_matrices(blocks: DataFrame, height: int, width: int) -> DataFrame:
    """Materialize ``blocks``, converting the row-major ``values`` to a dense MLlib ``matrix``."""
    fields = f"1Y, {height}, {width}, NULL, NULL, values, true"
    matrix_struct = expr(f"struct({fields})").cast(MatrixUDT.sqlType().toNullable())
    materialized_df = materialize(
        blocks.withColumn("matrix", matrix_struct).drop("values")
    ).frame
    schema = StructType(materialized_df.schema.fields[:-1]).add("matrix", MatrixUDT())
    return blocks.sparkSession.read.schema(schema).parquet(
        *materialized_df.inputFiles()
    )


def _to_block_matrix(
    blocks: DataFrame,
    lane_sql: str,
    block_shape: tuple[int, int],
    grid: tuple[int, int],
) -> BlockMatrix:
    """Build a ``grid`` of equal-sized blocks, each at row ``block`` and column ``lane_sql``."""
    indexed_df = blocks.selectExpr(f"struct(block, {lane_sql} AS lane)", "matrix")
    matrix_shape = block_shape[0] * grid[0], block_shape[1] * grid[1]
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *block_shape, *matrix_shape),
        *block_shape,
    )


def _block_matrix_to_df(matrix: BlockMatrix) -> DataFrame:
    """Return ``(block, values, isTransposed)``, where ``block`` is the block row index."""
    blocks = callMLlibFunc("getMatrixBlocks", matrix._java_matrix_wrapper._java_model)
    unwrapped_df = blocks.select(
        col("_1._1").alias("block"), unwrap_udt("_2").alias("matrix")
    )
    return unwrapped_df.select("block", "matrix.values", "matrix.isTransposed")


def _subtract_vector(vectors: Column, offset: np.ndarray) -> Column:
    # Spark constant-folds this into one array literal; a list would be one expression per entry.
    offset_array = split(lit(",".join(map(repr, offset.tolist()))), ",").cast(
        "array<double>"
    )
    return zip_with(vectors, offset_array, lambda x, y: x - y)


def _sum_vectors(df: DataFrame) -> np.ndarray:
    """Return the element-wise sum of the equal-length arrays in ``values``."""
    sums = (
        df.select(posexplode_outer("values"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    return sums.toArrow().sort_by("pos")["sum"].to_numpy()


def _is_valid_vector(column: str) -> Column:
    entries = col(column).cast("array<double>")
    # Spark orders NaN above infinity, and array_max and array_min ignore nulls.
    in_range = greatest(array_max(entries), -array_min(entries)) <= MAX_ABS_ENTRY
    return in_range & array_contains(entries, math.inf).isNotNull()


def _find_reference_vector(vectors: DataFrame, column: str) -> np.ndarray:
    """Return any valid vector of the most common length, or an empty one if there is none."""
    valid_df = vectors.select(column).filter(_is_valid_vector(column))
    length_counts = valid_df.groupBy(size(column).alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.zeros(0)
    return np.array(
        valid_df.filter(size(column) == most_common["length"]).first()[0], float
    )
