"""Arithmetic on latent factor vectors stored as numeric arrays."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, size: int, start: int = 0) -> Column:
    """Compute the dot product over ``size`` elements of two arrays, unrolled to enable codegen."""
    indices = range(start, start + size)
    return F.expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in indices))


def squared_norm(vector: str) -> Column:
    """Compute the squared L2 norm of an array column in double precision."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))


def unit_vector(vector: str) -> Column:
    """L2-normalize a vector in double precision. Zero vectors remain zero."""
    norm = F.sqrt(squared_norm(vector))
    return F.transform(vector, lambda x: F.zeroifnull(F.try_divide(x, norm)))


def vector_sum(vector: Column) -> Column:
    """Sum equal-length arrays element-wise across rows, with map-side partial aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))
