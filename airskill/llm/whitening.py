"""PCA whitening of embeddings: project them onto their principal components and scale each to unit variance.

The covariance is computed over all rows in two passes, so vectors are centred before they are multiplied and a
large common offset causes no loss of precision. Each task computes partial sums that Spark aggregates element-wise.
Vectors are never shuffled. Collected and broadcast data sizes depend only on the dimension, up to ``MAX_DIMENSION``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
)
from pyspark.sql.types import IntegralType

from airskill.functions.text import quoted_col
from airskill.llm.eigen import leading_eigenpairs
from airskill.llm.execution import iter_batch_slices, stored, with_arrow_columns
from airskill.llm.vectors import as_matrix, as_vectors, is_valid_vector
from airskill.session import create_literal_df

# A covariance matrix or full projection matrix of this dimension takes 128 MB.
MAX_DIMENSION = 4096

_MODEL = (
    "n bigint, whole_sums array<decimal(38,0)>, sums array<double>, "
    "components array<double>, variances array<double>, total_variance double"
)


@dataclass(frozen=True)
class Centroid:
    """Vector count and per-dimension sums. The sums are exact for integer vectors."""

    n: int
    sums: tuple[int | float, ...]

    def centred(self, vectors: pa.Array) -> np.ndarray:
        """Subtract the mean. For integer vectors, its integer part is subtracted first, which is exact at any offset."""
        matrix = as_matrix(vectors, len(self.sums))
        int_parts = [
            total // self.n if isinstance(total, int) else 0 for total in self.sums
        ]
        frac_parts = [
            (total - int_part * self.n) / self.n
            for total, int_part in zip(self.sums, int_parts)
        ]
        return (matrix - np.array(int_parts, np.int64)) - np.array(frac_parts)


@dataclass(frozen=True)
class WhiteningModel:
    """A covariance matrix's leading unit eigenvectors (as rows), their eigenvalues (descending) and its trace."""

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """Projection matrix that maps centred row vectors to whitened vectors."""
        return self.components.T / np.sqrt(self.variances)


def _valid_vector_or_null(column: str) -> Column:
    return when(is_valid_vector(quoted_col(column)), quoted_col(column))


def _select_valid_vectors(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(quoted_col(column).alias("vector")).filter(
        is_valid_vector(col("vector"))
    )


def _compute_centroid(vectors_df: DataFrame) -> Centroid:
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    # Each vector yields exactly one row at position 0 (or a null position if empty), which gives the vector count.
    elements_df = vectors_df.select(posexplode_outer("vector").alias("position", "x"))
    total = F.sum(col("x").cast("decimal(28,0)" if is_integral else "double")).alias(
        "total"
    )
    totals = elements_df.groupBy("position").agg(count("*").alias("n"), total)
    totals = totals.orderBy("position").limit(MAX_DIMENSION + 2).collect()
    sums = tuple(
        int(row.total) if is_integral else row.total
        for row in totals
        if row.position is not None
    )
    if len(sums) > MAX_DIMENSION:
        raise ValueError(f"vectors may have at most {MAX_DIMENSION} components")
    return Centroid(sum(row.n for row in totals if not row.position), sums)


def compute_covariance(
    rows: DataFrame, column: str = "embedding"
) -> tuple[Centroid, np.ndarray]:
    """Return the centroid and population covariance matrix (divisor n) of the valid vectors in ``column``."""
    vectors_df = _select_valid_vectors(rows, column)
    centroid = _compute_centroid(vectors_df)
    dim = len(centroid.sums)

    def accumulate_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((dim, dim))
        for chunk in (chunk for batch in batches for chunk in iter_batch_slices(batch)):
            centred = centroid.centred(chunk[0])
            scatter += centred.T @ centred
        indices = np.flatnonzero(np.triu(scatter))
        yield from iter_batch_slices(
            pa.record_batch([indices, scatter.ravel()[indices]], ["cell", "product"])
        )

    cell_sums = (
        vectors_df.mapInArrow(accumulate_scatter, "cell long, product double")
        .groupBy("cell")
        .agg(F.sum("product"))
        .toArrow()
    )
    upper_triangle = np.zeros((dim, dim))
    upper_triangle.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy() / max(
        centroid.n, 1
    )
    if not np.isfinite(upper_triangle).all():
        raise OverflowError("the covariance of these vectors is too large for doubles")
    return centroid, upper_triangle + np.triu(upper_triangle, 1).T


def fit_whitening(
    rows: DataFrame, n_components: int, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top ``n_components`` principal components of the vectors in ``column``.

    Vectors that are null or contain a null or non-finite element are ignored. Duplicate rows are all counted, and
    shorter vectors are zero-padded. A zero-variance direction cannot be scaled to unit variance, so rank-deficient
    data may yield fewer components, and an empty table or a single point yields none. Repeated eigenvalues get an
    arbitrary orthonormal basis of their eigenspace. Each component's largest entry is positive.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    centroid, covariance = compute_covariance(rows, column)
    variances, components = leading_eigenpairs(covariance, n_components)
    return WhiteningModel(centroid, components, variances, float(covariance.trace()))


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Save a model to a new Parquet directory so that future vectors can be whitened into the same space."""
    sums = model.centre.sums
    is_integral = all(isinstance(total, int) for total in sums)
    row = {
        "n": model.centre.n,
        "whole_sums": list(map(Decimal, sums)) if is_integral else None,
        "sums": None if is_integral else sums,
        "components": model.components.ravel(),
        "variances": model.variances,
        "total_variance": model.total_variance,
    }
    create_literal_df(spark, _MODEL, [row]).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by :func:`save_whitening`. The round trip is lossless."""
    row = spark.read.schema(_MODEL).parquet(path).first()
    sums = tuple(row.sums if row.whole_sums is None else map(int, row.whole_sums))
    components = np.reshape(row.components, (len(row.variances), len(sums)))
    return WhiteningModel(
        Centroid(row.n, sums), components, np.array(row.variances), row.total_variance
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: the centred vector projected onto each component and divided by its standard deviation.

    Preserves all rows, including duplicates, and needs no shuffle. The result is null if the vector is null or has a
    null or non-finite element; other vectors are truncated or zero-padded to the model's dimension. An existing
    ``whitened`` column is replaced, all other columns pass through, and empty input gives empty output.
    """
    projection_broadcast = rows.sparkSession.sparkContext.broadcast(model.projection)
    centroid = model.centre

    def project(vectors: pa.Array) -> list[pa.Array]:
        return [
            as_vectors(
                centroid.centred(vectors) @ projection_broadcast.value,
                vectors.is_null(),
            )
        ]

    masked_df = rows.withColumn("whitened", _valid_vector_or_null(column))
    return with_arrow_columns(
        masked_df, ["whitened"], project, "whitened array<double>"
    )


def identity_error(rows: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of the covariance minus the identity, or 0 for zero-dimensional vectors."""
    _, covariance = compute_covariance(rows, column)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def scaled_deviation(vector: Column, centroid: Centroid) -> Column:
    """Compute the exact sum of (n * x - sum)^2 for an integer vector: n^2 times its squared distance from the mean.

    Returns null if the result overflows a long.
    """
    # Decompose each sum as n * quotient + remainder so that no intermediate value exceeds the result.
    parts = (
        zip(*(divmod(total, centroid.n) for total in centroid.sums))
        if centroid.sums
        else ((), ())
    )
    quotients, remainders = (lit(np.array(part, np.int64)) for part in parts)

    def scaled_offset(quotient: Column, index: Column) -> Column:
        shifted = try_subtract(coalesce(get(vector, index), lit(0)), quotient)
        return try_subtract(try_multiply(shifted, lit(centroid.n)), remainders[index])

    offsets = transform(quotients, scaled_offset)
    return aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )


def whitened_components(rows: DataFrame, n_components: int) -> DataFrame:
    """Fit and whiten the integer vectors in ``embedding``, returning one row per ``vec_id`` and 1-based ``component``.

    Each row has the vector count ``n``, the :func:`scaled_deviation` as ``deviation``, the ``whitened`` value, the
    ``explained`` variance ratio and the overall :func:`identity_error`. As in :func:`fit_whitening`, invalid vectors
    are dropped and duplicates are kept. Empty input gives empty output. Other columns are ignored.
    """
    vectors_df = stored(rows.select("vec_id", "embedding")).filter(
        is_valid_vector(col("embedding"))
    )
    model = fit_whitening(vectors_df, n_components)
    deviation = scaled_deviation(col("embedding"), model.centre).alias("deviation")
    whitened_df = stored(
        whiten(vectors_df, model).select("vec_id", deviation, "whitened")
    )
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.centre.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(identity_error(whitened_df)).alias("identity_error"),
    )
