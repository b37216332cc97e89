"""The two profiles of the flow model and the job that runs them.

``SPARSE`` (the default): seed = sum of past flows with structural zeros,
margins passed to the fit as they are (each divided by its own total), fitted
shares rescaled to the outflow total, published in steps of 0.2.

``SMOOTHED``: seed = mean of past flows with a nominal 0.01 in every
unobserved cell, margins balanced so that totals agree, fitted counts,
published in steps of 0.1.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.operators.dependent_rounding import round_keeping_zones
from flowfit.operators.history import CELL, reject_bad_rows
from flowfit.operators.ipf import fit_strata
from flowfit.operators.margins import balance_margins, build_margins, external_margins
from flowfit.operators.rounding import quantise
from flowfit.operators.seed import align_inputs, build_seed_mean, build_seed_sum, seed_grid_zones
from flowfit.session import work_dir
from flowfit.sources.staging import reuse_or_build

# Zones that appear in flows but publish no totals of their own.
EXTERNAL_ZONES = ("X90000001", "X90000002")
# Source tag of the wide mid-2021 release of components of change.
WIDE_SOURCE = "mid-2021 release"


@dataclass(frozen=True)
class Profile:
    name: str
    year: int
    first_year: int
    last_year: int
    seed: str            # 'sum' or 'mean'
    seed_fill: float
    balance: bool
    mode: str            # 'proportions' or 'counts'
    max_iter: int
    min_fraction: int
    tol: float = 1e-10
    jump_scale: float = 4.0
    random_seed: int = 42
    external: tuple = EXTERNAL_ZONES
    exact_gross: bool = False  # gross-flow search that always meets the external net
    nonnegative_gross: bool = False  # raise the inflow where a step would make the outflow negative
    history_distinct: bool = False  # the history given is de-duplicated already
    exclude_diagonal: bool = False  # no flows of a zone to itself

    def for_year(self, year: int, history_years: int = 9) -> "Profile":
        """The same profile for another target year, from the
        ``history_years`` years before it."""
        return replace(self, year=year, first_year=year - history_years, last_year=year - 1)


SPARSE = Profile("sparse", 2023, 2014, 2022, "sum", 0.0, False, "proportions", 150_000, 5)
SMOOTHED = Profile("smoothed", 2021, 2018, 2020, "mean", 0.01, True, "counts", 40_000, 10)


def model_margins(components: DataFrame, od: DataFrame, p: Profile, negative: bool = False) -> DataFrame:
    """Targets of the fit: reported margins plus modelled external margins,
    truncated to whole numbers, balanced for the smoothed profile.  A negative
    reported total is an error, or with ``negative`` a margin like any other,
    for reports on the totals as published."""
    od = reject_bad_rows(od, [*CELL, "year"], "history")
    components = reject_bad_rows(components, ["zone", "age", "sex", "year", "component"], "components",
                                 signed=F.col("component").endswith("_net") | F.lit(negative))
    ext = external_margins(components, od, p.year, p.first_year, p.last_year, p.external, p.jump_scale,
                           exact=p.exact_gross, distinct=not p.history_distinct,
                           nonnegative=p.nonnegative_gross)
    margins = build_margins(components, ext, p.year)
    return balance_margins(margins) if p.balance else margins


def model_seed(od: DataFrame, p: Profile) -> DataFrame:
    distinct = not p.history_distinct
    od = reject_bad_rows(od, [*CELL, "year"], "history")
    if p.seed == "sum":
        return build_seed_sum(od, p.first_year, p.last_year, distinct=distinct)
    return build_seed_mean(od, p.first_year, p.last_year, p.seed_fill, distinct=distinct)


def model_inputs(spark: SparkSession, components: DataFrame, od: DataFrame, p: Profile,
                 seed: DataFrame | None = None, negative: bool = False) -> tuple[DataFrame, DataFrame]:
    """Seed and margins of a profile, each computed once and saved in the
    shared work folder: alignment reads both several times, and neither is
    larger than zones squared per stratum."""
    work_dir(spark)
    margins = model_margins(components, od, p, negative).checkpoint(eager=True)
    seed = model_seed(od, p).checkpoint(eager=True) if seed is None else seed
    return seed, margins


def model_fit(spark: SparkSession, components: DataFrame, od: DataFrame, p: Profile,
              seed: DataFrame | None = None) -> DataFrame:
    """The raw fit (cells and per-stratum diagnostics, see ``fit_strata``)."""
    seed, margins = model_inputs(spark, components, od, p, seed)
    grid_o = grid_d = None
    if p.seed_fill > 0:
        grid_o, grid_d = seed_grid_zones(od, p.first_year, p.last_year)
    aligned = align_inputs(seed, margins, p.seed_fill, grid_o, grid_d, keep_grid=p.seed_fill > 0,
                           exclude_diagonal=p.exclude_diagonal)
    return fit_strata(aligned, p.mode, p.seed_fill, p.tol, p.max_iter)


def publish(fitted: DataFrame, p: Profile) -> DataFrame:
    """Published flows: fitted flows quantised to multiples of
    1/min_fraction per stratum, zeros dropped, with the target year."""
    rounded = quantise(fitted, "value", min_fraction=p.min_fraction, random_seed=p.random_seed)
    return rounded.select("origin", "destination", "age", "sex",
                          F.lit(p.year).cast("int").alias("year"), "value")


def publish_whole(fitted: DataFrame, p: Profile) -> DataFrame:
    """Like ``publish``, as whole persons and with every zone's total outflow
    and inflow within one person of the fitted one."""
    rounded = round_keeping_zones(fitted, random_seed=p.random_seed)
    return rounded.select("origin", "destination", "age", "sex", F.lit(p.year).cast("int").alias("year"), "value")


def run_model(spark: SparkSession, components: DataFrame, od: DataFrame, p: Profile, out_dir: str,
              reuse_seed: bool = False, publish: Callable[[DataFrame, Profile], DataFrame] = publish) -> DataFrame:
    """Run one profile end to end, writing its stages under ``out_dir``:

    * ``seed/``       the seed table;
    * ``fit/``        the unrounded fit, partitioned by ``kind``: ``cell``
                      rows are the fitted flows, ``stat`` rows the per-stratum
                      sweeps and margin errors;
    * ``flows/``      the published flows, partitioned by year;
    * ``flows_csv/``  the same as CSV with a header.

    Each stage is written and read back, so later stages start from files
    rather than recomputing the lineage (and survive lost executors).
    Returns the published flows read back from ``flows/``.

    With ``reuse_seed``, a seed that an earlier such run left there is used
    again unless the history or the profile's seed settings have changed since.
    Telling that takes one more scan of the history, without a shuffle.
    """
    seed_path, fit_path = f"{out_dir}/seed", f"{out_dir}/fit"
    flows_path, csv_path = f"{out_dir}/flows", f"{out_dir}/flows_csv"
    if reuse_seed:
        window = od.where(F.col("year").between(p.first_year, p.last_year))
        settings = {"first_year": p.first_year, "last_year": p.last_year, "aggregate": p.seed, "fill": p.seed_fill,
                    "distinct": p.history_distinct}
        seed = reuse_or_build(spark, seed_path, settings, window, lambda: model_seed(od, p))
    else:
        model_seed(od, p).write.mode("overwrite").parquet(seed_path)
        seed = spark.read.parquet(seed_path)
    fit = model_fit(spark, components, od, p, seed)
    fit.write.mode("overwrite").partitionBy("kind").parquet(fit_path)
    fitted = (spark.read.parquet(fit_path).where(F.col("kind") == "cell")
              .select("origin", "destination", "age", "sex", "value"))
    flows = publish(fitted, p)
    flows.write.mode("overwrite").partitionBy("year").parquet(flows_path)
    published = spark.read.parquet(flows_path)
    (published.write.mode("overwrite")
     .option("header", True).option("nullValue", "NA").csv(csv_path))
    return published.select("origin", "destination", "age", "sex",
                            F.col("year").cast("int").alias("year"), "value")
