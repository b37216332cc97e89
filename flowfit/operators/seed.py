"""Seed matrices from history, and aligning them with the margins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.functions.aggregates import mean_strict, sum_skip_nulls
from flowfit.operators.history import CELL, STRATA, history_window


def build_seed_sum(od: DataFrame, first_year: int, last_year: int,
                   cell: Sequence[str] = CELL, distinct: bool = True) -> DataFrame:
    """Seed of the sparse profile: per observed cell, the sum of its non-null
    values over distinct history rows (0 if all are null).  Unobserved cells
    are structural zeros and are not listed."""
    rows = history_window(od, first_year, last_year, distinct=distinct)
    return rows.groupBy(*cell).agg(sum_skip_nulls("value").alias("value"))


def build_seed_mean(od: DataFrame, first_year: int, last_year: int, fill: float = 0.01,
                    cell: Sequence[str] = CELL, distinct: bool = True) -> DataFrame:
    """Seed of the smoothed profile: per observed cell, the mean of its rows
    (dividing by the rows present, not the years in the window); a cell with a
    null value gets ``fill``.  Every other cell of the grid (origins seen x
    destinations seen x strata seen, self-flows included) is implied to hold
    ``fill`` and is not listed."""
    rows = history_window(od, first_year, last_year, distinct=distinct)
    return rows.groupBy(*cell).agg(F.coalesce(mean_strict("value"), F.lit(float(fill))).alias("value"))


def seed_grid_zones(od: DataFrame, first_year: int, last_year: int):
    """Origins and destinations seen in the history window: the axes of the
    smoothed seed grid.  Each is one row per zone."""
    rows = od.where(F.col("year").between(first_year, last_year))
    return (rows.select(F.col("origin").alias("zone")).distinct(),
            rows.select(F.col("destination").alias("zone")).distinct())


def align_inputs(seed: DataFrame, margins: DataFrame, seed_fill: float = 0.0,
                 grid_origins: DataFrame | None = None,
                 grid_destinations: DataFrame | None = None,
                 strata: Sequence[str] = STRATA, keep_grid: bool = False,
                 exclude_diagonal: bool = False) -> DataFrame:
    """Put seed and margins of each stratum on the same zone axes, by key.

    Per stratum present in the margins: origins are the zones with an out
    margin or a seed cell as origin, destinations likewise.  Rows:
    ``kind='cell'`` per seed cell (value > 0 for a zero fill; every listed
    cell otherwise, since a listed zero is observed, not filled);
    ``kind='out'`` per origin and ``kind='in'`` per destination, value the
    margin or 0 when absent.  Seed strata without margins give no rows; a
    stratum with margins but no seed cell fails, naming the stratum; with a
    fill, it fails only if one of its key values is nowhere in the seed.

    With ``keep_grid`` the out/in rows carry a boolean ``grid``: whether the
    zone is an axis of the seed grid (``grid_origins``/``grid_destinations``),
    which the fit needs to place the ``seed_fill``.

    With ``exclude_diagonal``, no zone flows to itself: such seed cells are
    left out or, with a fill, listed as zero.
    """
    keys = list(strata)
    margin_strata = margins.select(*keys).distinct()
    seed_strata = seed.select(*keys).distinct().withColumn("_has_seed", F.lit(True))
    if seed_fill > 0:  # the filled grid has every combination of the strata values seen
        seed_strata = margin_strata
        for k in keys:
            seed_strata = seed_strata.join(seed.select(k).distinct(), k, "left_semi")
        seed_strata = seed_strata.withColumn("_has_seed", F.lit(True))
    check = margin_strata.join(seed_strata, keys, "left")
    listed = seed.join(margin_strata, keys, "left_semi")
    cells = listed.where(F.col("value") != 0) if seed_fill == 0 else listed
    if exclude_diagonal:
        cells = cells.where(F.col("origin") != F.col("destination"))

    def axis(direction: str, zone_col: str, grid: DataFrame | None):
        marg = (margins.where(F.col("direction") == direction)
                .select(*keys, F.col("zone"), F.col("value").cast("double").alias("value")))
        seen = listed.select(*keys, F.col(zone_col).alias("zone")).distinct()
        rows = (marg.join(seen, [*keys, "zone"], "full")
                .select(*keys, "zone", F.coalesce("value", F.lit(0.0)).alias("value")))
        rows = rows.join(check, keys, "left")
        message = F.concat(F.lit("stratum "), F.to_json(F.struct(*[F.col(k) for k in keys])),
                           F.lit(": margins but no seed cell"))
        rows = rows.withColumn("value", F.when(F.col("_has_seed").isNull(), F.raise_error(message)
                                               .cast("double")).otherwise(F.col("value")))
        if keep_grid:
            if grid is None:
                rows = rows.withColumn("grid", F.lit(True))
            else:
                flagged = grid.select("zone").distinct().withColumn("grid", F.lit(True))
                rows = (rows.join(flagged, "zone", "left")
                        .withColumn("grid", F.coalesce("grid", F.lit(False))))
        other = "destination" if zone_col == "origin" else "origin"
        cols = [F.lit(direction).alias("kind"),
                F.col("zone").alias(zone_col), F.lit(None).cast("string").alias(other)]
        out = rows.select(*cols, *keys, "value", *(["grid"] if keep_grid else []))
        return out.select("kind", "origin", "destination", *keys, "value",
                          *(["grid"] if keep_grid else []))

    cell_rows = cells.select(F.lit("cell").alias("kind"), "origin", "destination", *keys,
                             F.col("value").cast("double").alias("value"))
    if keep_grid:
        cell_rows = cell_rows.withColumn("grid", F.lit(None).cast("boolean"))
    outs, ins = axis("out", "origin", grid_origins), axis("in", "destination", grid_destinations)
    if exclude_diagonal and seed_fill > 0:
        own = (outs.select(*keys, "origin").join(ins.select(*keys, F.col("destination").alias("origin")), [*keys, "origin"])
               .select(F.lit("cell").alias("kind"), "origin", F.col("origin").alias("destination"), *keys,
                       F.lit(0.0).alias("value")))
        cell_rows = cell_rows.unionByName(own, allowMissingColumns=True)
    return cell_rows.unionByName(outs).unionByName(ins)
