"""What operators on vector columns share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def whole(vector: Column) -> Column:
    """True for vectors with components that are neither null nor, among doubles, non-finite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                                           & (F.abs(c.cast("double")) < float("inf")))


def of_usual_length(rows: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` has the most common length, of several the least; none for no rows."""
    length = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size(vector) == (length["n"] if length else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The lists of a column, all of one length, as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)
