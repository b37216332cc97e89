"""Iterative proportional fitting of many strata in parallel.

Catalyst has no loop-until-converged operator, so each stratum is fitted by
NumPy inside one Spark task (``groupBy(strata).applyInArrow``).  The input
is the aligned long table of seed cells and margins, which is bounded by the
number of zones squared per stratum, not by the number of history rows: the
history has already been aggregated into the seed.  One shuffle moves every
stratum to its task, however many sweeps the fits take.

The fit's output carries both the fitted cells and one diagnostics row per
stratum, so a job fits once and derives flows and convergence reports from
the same (persisted or written) result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from flowfit.operators import ipf_kernel
from flowfit.operators.history import STRATA
from flowfit.operators.seed import align_inputs
from flowfit.session import work_dir

cloudpickle.register_pickle_by_value(ipf_kernel)

FIT_COLUMNS = [
    ("kind", T.StringType()), ("origin", T.StringType()), ("destination", T.StringType()),
    ("value", T.DoubleType()), ("sweeps", T.IntegerType()), ("converged", T.BooleanType()),
    ("cells", T.LongType()), ("max_out_error", T.DoubleType()), ("max_in_error", T.DoubleType()),
]


def fit_strata(aligned: DataFrame, mode: str = "proportions", seed_fill: float = 0.0,
               tol: float = 1e-10, max_iter: int = 150_000,
               strata: Sequence[str] = STRATA, partitions: int | None = None,
               max_cells_per_task: int = 20_000_000,
               dense_limit: int = ipf_kernel.DENSE_LIMIT, listed_only: bool = False) -> DataFrame:
    """Fit every stratum of an ``align_inputs`` table.

    Returns rows with ``kind='cell'`` (origin, destination, value > 0) and one
    ``kind='stat'`` row per stratum (sweeps, converged, cells, max_out_error,
    max_in_error).  Errors (negative or null inputs, unequal totals for
    ``mode='counts'``, margins without seed) name the stratum.

    The input is hash-partitioned on the strata into a fixed number of
    partitions: the work per stratum is CPU, not bytes, so adaptive coalescing
    by size would wrongly pack all strata into one task.

    A task holds a matrix of zones by zones up to ``dense_limit`` cells, and
    beyond that only a stratum's listed cells, however many zones there are.
    With a ``seed_fill``, every cell of such a stratum may be positive; its
    task returns one factor per zone, and joins multiply them out across the
    cluster.  With ``listed_only``, only fitted cells that ``aligned`` lists
    are returned, so that the result doesn't grow with zones squared; the rest
    of a stratum's flow is its total less theirs (see ``unlisted_flow``).

    With a zero ``seed_fill``, a stratum with more than ``max_cells_per_task``
    listed cells (1-2 GB at the default) is fitted by sweeps across the
    cluster (``ipf_distributed``).
    """
    if mode not in ("counts", "proportions"):
        raise ValueError("mode must be 'counts' or 'proportions'")
    keys = list(strata)
    spark = aligned.sparkSession
    # The aligned input is bounded by zones squared per stratum; saving it in
    # the shared folder lets the size check and the fit read it once computed.
    work_dir(spark)
    aligned = aligned.checkpoint(eager=True)
    number = lambda kind: F.count_if(F.col("kind") == kind)
    cells, matrix, filled = number("cell"), number("out") * number("in"), F.lit(seed_fill > 0)
    sizes = aligned.groupBy(*keys).agg(
        F.when(~filled & (cells > max_cells_per_task), "spread").when(filled & (matrix > dense_limit), "factors")
        .otherwise("cells").alias("_way"))
    strata_by_way = {r["_way"]: r["count"] for r in sizes.groupBy("_way").count().collect()}
    if partitions is None:
        # one task per stratum at most: more would only schedule empty tasks
        partitions = max(1, min(sum(strata_by_way.values()), spark.sparkContext.defaultParallelism * 4))
    params = dict(mode=mode, seed_fill=float(seed_fill), tol=float(tol), max_iter=int(max_iter),
                  dense_limit=int(dense_limit), listed_only=listed_only)
    if set(strata_by_way) <= {"cells"}:
        return _fit_grouped(aligned, keys, partitions, params)

    going = lambda way: aligned.join(sizes.where(F.col("_way") == way).select(*keys), keys, "left_semi")
    fit = _fit_grouped(going("cells"), keys, partitions, params)
    if "factors" in strata_by_way:
        wide = going("factors")
        factors = _fit_grouped(wide, keys, partitions, params).checkpoint()
        fit = fit.unionByName(_multiplied_listed(factors, wide, keys) if listed_only
                              else _multiplied(factors, wide, seed_fill, keys))
    if "spread" in strata_by_way:
        from flowfit.operators.ipf_distributed import fit_distributed

        fit = fit.unionByName(fit_distributed(going("spread"), mode, tol, max_iter, keys))
    return fit


def _multiplied(factors: DataFrame, aligned: DataFrame, seed_fill: float, keys: list[str],
                parts: int = 64) -> DataFrame:
    """The fit of strata that returned a factor per zone, with their cells.

    All pairs of a stratum's zones are cells by definition of the fill.  The
    destinations are dealt into ``parts``, so that many tasks share a stratum;
    the number of partitions is given because the input is small and adaptive
    coalescing would pack it into one task.
    """
    grid = F.coalesce("grid", F.lit(False)) if "grid" in aligned.columns else F.lit(True)
    on_grid = aligned.where(F.col("kind") != "cell").select("kind", *keys, F.coalesce("origin", "destination").alias("zone"),
                                                            grid.alias("grid"))
    zones = (factors.where((F.col("kind") != "stat") & (F.col("value") > 0))
             .select("kind", *keys, F.coalesce("origin", "destination").alias("zone"), F.col("value").alias("factor"))
             .join(on_grid, ["kind", *keys, "zone"]))
    side = lambda kind, zone, part: zones.where(F.col("kind") == kind).select(
        *keys, F.col("zone").alias(zone), F.col("factor").alias(f"_{kind}"), F.col("grid").alias(f"_{kind}_grid"),
        part.alias("_part")).repartition(parts, *keys, "_part")
    pairs = (side("out", "origin", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
             .join(side("in", "destination", F.pmod(F.hash("zone"), F.lit(parts))), [*keys, "_part"]))
    listed = aligned.where(F.col("kind") == "cell").select(*keys, "origin", "destination", F.col("value").alias("_seed"))
    filled = F.when(F.col("_out_grid") & F.col("_in_grid"), F.lit(float(seed_fill))).otherwise(0.0)
    cells = (pairs.join(listed, [*keys, "origin", "destination"], "left")
             .select(*keys, F.lit("cell").alias("kind"), "origin", "destination",
                     (F.col("_out") * F.coalesce("_seed", filled) * F.col("_in")).alias("value"))
             .where(F.col("value") > 0))
    return factors.where(F.col("kind") == "stat").unionByName(cells, allowMissingColumns=True)


def _multiplied_listed(factors: DataFrame, aligned: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``_multiplied``, with the listed cells alone."""
    cells = aligned.where((F.col("kind") == "cell") & (F.col("value") > 0)).select("kind", *keys, "origin", "destination", "value")
    for kind, zone in (("out", "origin"), ("in", "destination")):
        factor = factors.where((F.col("kind") == kind) & (F.col("value") > 0)).select(*keys, zone, F.col("value").alias("_f"))
        cells = cells.join(factor, [*keys, zone]).withColumn("value", F.col("value") * F.col("_f")).drop("_f")
    return factors.where(F.col("kind") == "stat").unionByName(cells.where(F.col("value") > 0), allowMissingColumns=True)


def unlisted_flow(fit: DataFrame, margins: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """Per stratum, the flow (``unlisted``) of the cells that a fit of
    proportions with ``listed_only`` left out: a stratum with any fitted cell
    carries its whole outflow margin.  Strata without such cells have no row."""
    keys = list(strata)
    total = margins.where(F.col("direction") == "out").groupBy(*keys).agg(F.sum("value").alias("_total"))
    listed = fit.groupBy(*keys).agg(F.coalesce(F.sum("value"), F.lit(0.0)).alias("_listed"), F.max("cells").alias("_cells"),
                                    F.count_if(F.col("kind") == "cell").alias("_returned"))
    return (listed.where(F.col("_cells") > F.col("_returned")).join(total, keys)
            .select(*keys, F.greatest(F.col("_total") - F.col("_listed"), F.lit(0.0)).alias("unlisted")))


def _zone_codes(aligned: DataFrame) -> DataFrame:
    """Distinct zone names with a unique 64-bit code, saved once so that the
    codes stay the same wherever the table is read.  The Python tasks then
    carry integers instead of strings (8 bytes a cell instead of a Python
    string object)."""
    zones = (aligned.select(F.col("origin").alias("zone"))
             .union(aligned.select(F.col("destination").alias("zone")))
             .where(F.col("zone").isNotNull()).distinct())
    return zones.withColumn("code", F.monotonically_increasing_id()).checkpoint(eager=True)


def _fit_grouped(aligned: DataFrame, keys: list[str], partitions: int, params: dict) -> DataFrame:
    """One stratum per task: NumPy sweeps inside ``applyInArrow``, which takes
    and returns a stratum in batches, so that a task holds its numbers only."""
    codes = _zone_codes(aligned)
    origin_codes = codes.select(F.col("zone").alias("origin"), F.col("code").alias("_o"))
    dest_codes = codes.select(F.col("zone").alias("destination"), F.col("code").alias("_d"))
    extra = [c for c in aligned.columns if c not in ("kind", "origin", "destination", "value", *keys)]
    coded = (aligned.join(origin_codes, "origin", "left").join(dest_codes, "destination", "left")
             .select("kind", F.coalesce("_o", F.lit(-1)).alias("origin"),
                     F.coalesce("_d", F.lit(-1)).alias("destination"), *keys, "value", *extra))
    key_fields = [aligned.schema[k] for k in keys]
    coded_columns = [(n, T.LongType() if n in ("origin", "destination") else t) for n, t in FIT_COLUMNS]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in key_fields]
                          + [T.StructField(n, t, True) for n, t in coded_columns])
    arrow_schema = to_arrow_schema(schema)
    numbers = ["kind", "origin", "destination", "value", *extra]

    def fit_group(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stratum = dict(zip(keys, (k.as_py() for k in key)))
        rows = (batch.select(numbers).to_pandas() for batch in batches)
        for part in ipf_kernel.fit_in_parts(rows, stratum, **params):
            yield pa.RecordBatch.from_pandas(part, arrow_schema, preserve_index=False)

    fitted = (coded.repartition(partitions, *keys)
              .groupBy(*keys).applyInArrow(fit_group, schema))
    origin_names = codes.select(F.col("code").alias("origin"), F.col("zone").alias("_origin"))
    dest_names = codes.select(F.col("code").alias("destination"), F.col("zone").alias("_destination"))
    return (fitted.join(origin_names, "origin", "left").join(dest_names, "destination", "left")
            .select(*keys, "kind", F.col("_origin").alias("origin"), F.col("_destination").alias("destination"),
                    *[n for n, _ in FIT_COLUMNS[3:]]))


def fitted_cells(fit: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """The fitted cells of a ``fit_strata`` result."""
    return fit.where(F.col("kind") == "cell").select("origin", "destination", *strata, "value")


def fit_diagnostics(fit: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """One row per stratum: sweeps used, whether the fit converged before the
    cap, fitted cells > 0 and the worst absolute margin errors."""
    return fit.where(F.col("kind") == "stat").select(
        *strata, "sweeps", "converged", "cells", "max_out_error", "max_in_error")


def ipf_counts(aligned: DataFrame, seed_fill: float = 0.0, tol: float = 1e-10,
               max_iter: int = 40_000, strata: Sequence[str] = STRATA) -> DataFrame:
    """Fitted counts; the margins of every stratum must have equal totals."""
    return fitted_cells(fit_strata(aligned, "counts", seed_fill, tol, max_iter, strata), strata)


def ipf_proportions(aligned: DataFrame, seed_fill: float = 0.0, tol: float = 1e-10,
                    max_iter: int = 150_000, strata: Sequence[str] = STRATA) -> DataFrame:
    """Fitted shares rescaled to each stratum's outflow total; margin totals
    may differ."""
    return fitted_cells(fit_strata(aligned, "proportions", seed_fill, tol, max_iter, strata), strata)


def fit_flows(seed: DataFrame, sent: DataFrame, received: DataFrame, strata: Sequence[str], origin: str,
              destination: str, value: str, tol: float = 1e-10, max_iter: int = 150_000) -> DataFrame:
    """``ipf_proportions`` for a flow table with column names of its own.

    ``seed`` holds past flows (``origin``, ``destination``, ``strata``,
    ``value``), ``sent`` and ``received`` the totals to meet per origin and per
    destination.  Returns the positive fitted flows with the same columns as
    ``seed``; strata without past flows give none.
    """
    keys = [f"stratum_{k}" for k in strata]  # can't clash with the fit's own columns
    named = lambda df, **cols: df.select(*[F.col(c).alias(n) for n, c in cols.items()],
                                         *[F.col(k).alias(n) for k, n in zip(strata, keys)])
    cells = named(seed, origin=origin, destination=destination, value=value)
    margins = (named(sent, zone=origin, value=value).withColumn("direction", F.lit("out"))
               .unionByName(named(received, zone=destination, value=value).withColumn("direction", F.lit("in")))
               .join(cells.where("value > 0").select(*keys).distinct(), keys, "left_semi"))
    fitted = ipf_proportions(align_inputs(cells, margins, strata=keys), tol=tol, max_iter=max_iter, strata=keys)
    return fitted.select(F.col("origin").alias(origin), F.col("destination").alias(destination),
                         *[F.col(n).alias(k) for k, n in zip(strata, keys)], F.col("value").alias(value))
