"""Projecting zone populations with constant yearly rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowfit.functions.scalars import recode
from flowfit.operators.history import CELL, history_window

KEY = ("zone", "age", "sex")
OLDEST = 90  # the last age group is open-ended


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def yearly_means(wide: DataFrame, years: Sequence[int]) -> DataFrame:
    """Mean yearly components of every zone, age 0-90 and sex of a wide
    release, over the years that have a value (0 if none has), and ``start``:
    the last year's population, or the mean if that is null."""
    def mean(component: str) -> Column:
        present = F.array_compact(F.array(*[F.col(f"{component}_{y}").cast("double") for y in years]))
        total = F.aggregate(present, F.lit(0.0), lambda a, x: a + x)
        return F.when(F.size(present) > 0, total / F.size(present)).otherwise(F.lit(0.0))

    names = ("population", "births", "deaths", "international_in", "international_out")
    rows = (wide.select(F.col("ladcode21").alias("zone"), "age", recode("sex").alias("sex"),
                        *[mean(n).alias(n) for n in names],
                        F.coalesce(F.col(f"population_{max(years)}").cast("double"), mean("population")).alias("start")))
    grid = (rows.select("zone").distinct()
            .select("zone", F.explode(F.sequence(F.lit(0), F.lit(OLDEST))).alias("age"))
            .select("zone", "age", F.explode(F.array(F.lit("female"), F.lit("male"))).alias("sex")))
    return grid.join(rows, list(KEY), "left").fillna(0.0)


def mean_moves(od: DataFrame, years: Sequence[int]) -> DataFrame:
    """Mean yearly moves between different zones, by age and sex."""
    rows = history_window(od.where("origin != destination"), min(years), max(years), non_null="value")
    return rows.groupBy(*CELL).agg((F.sum("value") / len(years)).alias("moves"))


def move_rates(means: DataFrame, moves: DataFrame) -> DataFrame:
    """Share of a zone's people of one age and sex that moves to each other
    zone in a year.  ``listed`` tells whether the destination is projected too;
    movers to other zones leave the projection."""
    listed = means.select(F.col("zone").alias("destination")).distinct().withColumn("listed", F.lit(True))
    people = means.select(F.col("zone").alias("origin"), "age", "sex", "population")
    return (moves.join(people, ["origin", "age", "sex"]).join(listed, "destination", "left")
            .select(*CELL, _share(F.col("moves"), F.col("population")).alias("rate"),
                    F.coalesce("listed", F.lit(False)).alias("listed")))


def yearly_change(means: DataFrame, moves: DataFrame, rates: DataFrame) -> DataFrame:
    """What a year does to each zone, age and sex: ``stay`` is the share that
    neither dies nor leaves, ``scale`` the factor that keeps all leaving rates
    at a total of 1 or less, ``arrivals`` the people who come from outside."""
    zones = means.select(F.col("zone").alias("origin")).distinct()
    outside = (moves.join(zones, "origin", "left_anti")
               .groupBy(F.col("destination").alias("zone"), "age", "sex").agg(F.sum("moves").alias("_from_outside")))
    movers = rates.groupBy(F.col("origin").alias("zone"), "age", "sex").agg(F.sum("rate").alias("_moving"))
    leaving = F.col("_moving") + _share(F.col("deaths") + F.col("international_out"), F.col("population"))
    return (means.join(movers, list(KEY), "left").join(outside, list(KEY), "left").fillna(0.0)
            .withColumn("_leaving", leaving)
            .select(*KEY, "population", "births", F.greatest(F.lit(0.0), 1 - F.col("_leaving")).alias("stay"),
                    (1 / F.greatest(F.lit(1.0), F.col("_leaving"))).alias("scale"),
                    (F.col("international_in") + F.col("_from_outside")).alias("arrivals")))


def next_year(people: DataFrame, change: DataFrame, rates: DataFrame) -> DataFrame:
    """The population (``zone``, ``age``, ``sex``, ``people``) one year later.

    Everyone who stays, moves or arrives turns one year older; births follow
    the size of the zone's whole population.  All three kinds are summed in
    one aggregate, which combines movers before they are shuffled.
    """
    now = change.join(people, list(KEY))
    older = F.least(F.col("age") + 1, F.lit(OLDEST)).alias("age")
    staying = now.select("zone", older, "sex", (F.col("people") * F.col("stay") + F.col("arrivals")).alias("people"))
    source = now.select(F.col("zone").alias("origin"), "age", "sex", (F.col("people") * F.col("scale")).alias("_base"))
    moving = (rates.where("listed").join(source, ["origin", "age", "sex"])
              .select(F.col("destination").alias("zone"), older, "sex", (F.col("_base") * F.col("rate")).alias("people")))
    births = lambda sex: F.sum(F.when(F.col("sex") == sex, F.col("births")).otherwise(0.0))
    growth = _share(F.sum("people"), F.sum("population"))
    born = (now.groupBy("zone").agg(*[(births(s) * growth).alias(s) for s in ("female", "male")])
            .unpivot("zone", ["female", "male"], "sex", "people")
            .select("zone", F.lit(0).alias("age"), "sex", "people"))
    return staying.unionByName(moving).unionByName(born).groupBy(*KEY).agg(F.sum("people").alias("people"))
