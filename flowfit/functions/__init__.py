"""Column expressions built from Spark's built-in functions (JVM side)."""

from flowfit.functions.aggregates import mean_strict, sum_skip_nulls, sum_strict
from flowfit.functions.scalars import (
    keyed_uniform,
    log_factorial,
    measure_component,
    measure_year,
    poisson_loglik,
    recode,
    snap_whole,
)

__all__ = [
    "keyed_uniform", "log_factorial", "mean_strict", "measure_component",
    "measure_year", "poisson_loglik", "recode", "snap_whole", "sum_skip_nulls",
    "sum_strict",
]
