"""Helpers shared by the operators on embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matframe.session import ship_with_tasks

ship_with_tasks(__name__)


def all_finite(vector: Column) -> Column:
    """Whether an array is there and holds neither nulls nor infinite values nor NaN."""
    limit = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit))
    return F.coalesce(finite, F.lit(False))


def finite_vectors(rows: DataFrame, vector: str, key: str, dim: int | None = None) -> DataFrame:
    """Columns id and vector (array of doubles) of the rows with a finite vector of ``dim`` components.

    Without ``dim``, the commonest length counts, the longest of equally common ones.
    Empty vectors never do.
    """
    found = rows.select(F.col(key).cast("long").alias("id"),
                        F.col(vector).cast("array<double>").alias("vector"))
    found = found.filter(all_finite(F.col("vector")) & (F.size("vector") > 0))
    if dim is None:
        lengths = found.groupBy(F.size("vector").alias("dim")).count()
        commonest = lengths.orderBy(F.desc("count"), F.desc("dim")).first()
        dim = commonest.dim if commonest else 0
    return found.filter(F.size("vector") == dim)


def matrix_of(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long, complete lists."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def lists_of(matrix: np.ndarray) -> pa.Array:
    """A column with one list per row of a matrix."""
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(ends, np.ascontiguousarray(matrix).reshape(-1))
