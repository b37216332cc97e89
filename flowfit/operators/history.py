"""Selecting and de-duplicating rows of the origin-destination history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRATA = ("age", "sex")
CELL = ("origin", "destination", "age", "sex")


def history_window(od: DataFrame, first_year: int, last_year: int,
                   year: str = "year", non_null: str | None = None,
                   distinct: bool = True) -> DataFrame:
    """Distinct history rows of ``first_year``..``last_year`` (both included).

    Copies of a row collapse to one.  ``distinct`` is a hash aggregate with a
    map-side partial step, so even a huge group of copies is reduced inside
    each map task before anything is shuffled.  With ``non_null`` set, rows
    whose value column is null are dropped first (pushed into the scan).
    ``distinct=False`` is for a history that was staged de-duplicated
    already: it saves a shuffle.
    """
    rows = od.where(F.col(year).between(first_year, last_year))
    if non_null:
        rows = rows.where(F.col(non_null).isNotNull())
    return rows.distinct() if distinct else rows


def reject_bad_rows(df: DataFrame, keys: Sequence[str], what: str, value: str = "value",
                    signed: Column | None = None) -> DataFrame:
    """Fail at run time, naming the row's keys (its stratum among them), if a
    key is null or ``value`` is NaN or negative.  Where ``signed`` holds, a
    value may be negative.  Null values pass.

    ``raise_error`` runs inside the generated code and sits in the value
    column alone, so the check needs no extra pass and filters on the keys
    still reach the scan.
    """
    missing = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    negative = F.col(value) < 0
    if signed is not None:
        negative = negative & ~signed
    message = F.concat(F.lit(f"{what}: null key, NaN or negative value in row "), F.to_json(F.struct(*keys, value)))
    bad = missing | F.coalesce(F.isnan(value) | negative, F.lit(False))
    return df.withColumn(value, F.when(bad, F.raise_error(message).cast(df.schema[value].dataType))
                         .otherwise(F.col(value)))
