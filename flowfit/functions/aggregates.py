"""Aggregate expressions with explicit null rules.

Spark's ``sum`` and ``avg`` skip nulls; the strict forms here return null as
soon as one input is null.  All of them are ordinary declarative aggregates,
so Spark combines them map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_strict(c) -> Column:
    """Sum that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def sum_skip_nulls(c) -> Column:
    """Sum of the non-null values, 0 when all are null."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))


def mean_strict(c) -> Column:
    """Mean over rows that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))
