"""Helpers for embedding columns, shared by the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """The vector as doubles; null if it is null or empty, or holds a null, NaN or infinite entry."""
    doubles = vector.cast("array<double>")
    sound = F.forall(doubles, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.when(sound & (F.size(doubles) > 0), doubles)


def of_common_length(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the length that most vectors have, the longer one in a tie.

    Vectors of different lengths cannot be compared, and null ones have no length.
    """
    lengths = df.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return df.where(F.size(vector) == most["length"]) if most else df.where(F.lit(False))


def matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix with a row for each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
