"""Shared helpers for embedding operators: vector validation, integer quantization and matrix conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    forall,
    lit,
    raise_error,
    transform,
    when,
)


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and all its components are non-null and finite. Never returns null."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def quantize(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each component to the long ``floor(scale * x) + offset``; return null if :func:`is_valid_vector` is false.

    A component that overflows a long raises an error, since rounding would silently produce a different value.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        overflow_error = raise_error(
            concat(lit("too large for a 64-bit integer: "), scaled.cast("string"))
        )
        return when(
            F.abs(scaled) + abs(offset) < 2.0**63, floor(scaled) + offset
        ).otherwise(overflow_error)

    return when(is_valid_vector(vector), transform(vector, quantize_component))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack vectors into a matrix of the same dtype, truncated or zero-padded to ``width`` (default: the maximum length)."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width or 0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def as_vectors(matrix: np.ndarray, null_mask: pa.Array | None = None) -> pa.ListArray:
    """Convert matrix rows to an Arrow array of vectors, with nulls where ``null_mask`` is true."""
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()), mask=null_mask)
