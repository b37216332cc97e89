"""Scalar column expressions.

Everything here is a composition of built-in Spark functions, so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sex codes of the published releases: 1 is female, 2 is male.
SEX_LABELS = {1: "female", 2: "male"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure_year(name) -> Column:
    """Year of a ``<component>_<yyyy>`` name: its last four characters as an
    integer, null when they are not digits."""
    name = _col(name)
    return F.substring(name, -4, 4).try_cast("int")


def measure_component(name) -> Column:
    """Component of a ``<component>_<yyyy>`` name: all but its last five
    characters."""
    name = _col(name)
    return F.left(name, F.greatest(F.length(name) - 5, F.lit(0)))


def recode(code, mapping: dict | None = None) -> Column:
    """Map codes to labels; codes not listed pass through as their text and
    null stays null."""
    code = _col(code)
    mapping = SEX_LABELS if mapping is None else mapping
    expr = None
    for key, label in mapping.items():
        cond = code == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    text = code.cast("string")
    return text if expr is None else expr.otherwise(text)


def snap_whole(value, tol: float = 1e-6) -> Column:
    """Take a value within ``tol`` of a whole number as that number, so that
    11.9999999999 and 12 floor alike."""
    value = _col(value)
    nearest = F.bround(value, 0)
    return F.when(F.abs(value - nearest) <= F.lit(tol), nearest).otherwise(value)


_HALF_LN_2PI = 0.5 * math.log(2.0 * math.pi)


def log_factorial(k) -> Column:
    """ln(k!) for whole k >= 0, as a double.

    Exact ``ln(factorial(k))`` up to 20 (Spark's ``factorial`` stops there);
    beyond, Stirling's series for ln Gamma(k + 1) through the z^-7 term, whose
    error at k > 20 is below 1e-15 relative, i.e. at double precision.
    """
    k = _col(k)
    z = k.cast("double") + F.lit(1.0)
    stirling = ((z - F.lit(0.5)) * F.log(z) - z + F.lit(_HALF_LN_2PI)
                + F.lit(1.0) / (F.lit(12.0) * z)
                - F.lit(1.0) / (F.lit(360.0) * F.pow(z, 3))
                + F.lit(1.0) / (F.lit(1260.0) * F.pow(z, 5))
                - F.lit(1.0) / (F.lit(1680.0) * F.pow(z, 7)))
    small = F.log(F.factorial(F.least(F.greatest(k.cast("int"), F.lit(0)), F.lit(20))).cast("double"))
    return F.when(k <= F.lit(20), small).otherwise(stirling)


def poisson_loglik(k, rate) -> Column:
    """Poisson log-likelihood of count ``k`` at expected count ``rate``:
    k ln(rate) - rate - ln(k!).

    Edges are spelled out because ``ln(0)`` is null in Spark: k < 0 gives
    minus infinity; rate 0 gives 0 at k = 0 and minus infinity otherwise.
    """
    k, rate = _col(k), _col(rate)
    kd = k.cast("double")
    neg_inf = F.lit(float("-inf"))
    regular = kd * F.log(rate) - rate - log_factorial(k)
    return (F.when(kd < 0, neg_inf)
            .when(rate == 0, F.when(kd == 0, F.lit(0.0)).otherwise(neg_inf))
            .otherwise(regular))


def keyed_uniform(random_seed, *cols) -> Column:
    """A uniform number in (0, 1) derived from a hash of the random seed and
    the row's key columns.

    Unlike ``rand()`` it does not depend on partitioning or row order, so a
    draw is repeatable: u = (h + 0.5) / 2^52 with h the first 13 hex digits
    of the MD5 of ``seed|key1|key2|...``.
    """
    parts = [F.lit(str(random_seed))] + [F.coalesce(_col(c).cast("string"), F.lit("\u0000")) for c in cols]
    digest = F.md5(F.concat_ws("|", *parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))
