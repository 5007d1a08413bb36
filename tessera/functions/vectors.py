"""Validity rules for fixed-width measurement vectors stored as ``ARRAY<DOUBLE>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def element(features: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, NULL when the array is shorter."""
    return F.get(features, i)


def vector_problem(features: Column, dim: int | Column) -> Column:
    """First reason a vector cannot be scored, NULL when it can.

    null_vector: the array is NULL; wrong_width: it has other than ``dim`` elements;
    null_element: an element is NULL; not_finite: an element is NaN or infinite.
    """
    any_null = F.exists(features, lambda x: x.isNull())
    # NaN sorts above every number in Spark, so abs(NaN) < inf is false, like abs(inf) < inf.
    any_bad = F.exists(features, lambda x: ~(F.abs(x) < F.lit(INFINITY)))
    return (F.when(features.isNull(), "null_vector")
            .when(F.size(features) != dim, "wrong_width")
            .when(any_null, "null_element")
            .when(any_bad, "not_finite"))


def is_valid_vector(features: Column, dim: int | Column) -> Column:
    """True when ``features`` has exactly ``dim`` elements, all non-NULL and finite."""
    return vector_problem(features, dim).isNull()
