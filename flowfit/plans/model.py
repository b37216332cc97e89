"""Named queries for the steps and the whole runs of the flow model.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Jobs that stage their outputs write them below the session's
shared work folder (``spark.checkpoint.dir``), one sub-folder per job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.operators import margins as M
from flowfit.operators.history import CELL, STRATA, history_window
from flowfit.operators.ipf import fit_diagnostics, fitted_cells
from flowfit.operators.quality import (backtest_score, margin_drift as drift, margin_totals_check as totals_check,
                                       rounding_impact as impact, seed_coverage_report as coverage)
from flowfit.operators.reshape import tidy_components as tidy
from flowfit.operators.rounding import integerise as round_whole, quantise as round_step
from flowfit.operators.seed import align_inputs as align, build_seed_mean as seed_mean
from flowfit.operators.seed import build_seed_sum as seed_sum
from flowfit.plans.profiles import (SMOOTHED, SPARSE, WIDE_SOURCE, Profile, model_fit, model_inputs, model_margins,
                                    model_seed, publish_whole, run_model)
from flowfit.session import job_dir
from flowfit.sources.staging import read_staged, reuse_or_build, stage_distinct, stage_table
from flowfit.sources.tables import components, components_wide, od_history

P = SPARSE
# The published runs raise the external block's inflow where its outflow would turn negative.
FLAGSHIP, EARLIER = replace(SPARSE, nonnegative_gross=True), replace(SMOOTHED, nonnegative_gross=True)


def _inputs(spark: SparkSession, data_dir: str):
    return components(spark, data_dir), od_history(spark, data_dir)


def _wide_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide release tidied to long rows: the smoothed profile's totals."""
    return tidy(components_wide(spark, data_dir), WIDE_SOURCE)


def residual_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.residual_net(components(spark, data_dir), P.year, P.external)


def baseline_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.baseline_flows(od_history(spark, data_dir), P.first_year, P.last_year, P.external)


def member_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.member_shares(od_history(spark, data_dir), P.first_year, P.last_year, P.external)


def _gross(spark: SparkSession, data_dir: str) -> DataFrame:
    comp, od = _inputs(spark, data_dir)
    inputs = M.gross_inputs(comp, od, P.year, P.first_year, P.last_year, P.external)
    return M.fit_gross_to_net(inputs, jump_scale=P.jump_scale)


def fit_gross_to_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gross(spark, data_dir).select(*STRATA, "inflow", "outflow", "net_gap")


def apportion_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    od = od_history(spark, data_dir)
    shares = M.member_shares(od, P.first_year, P.last_year, P.external)
    return M.apportion_flows(_gross(spark, data_dir), shares, P.external)


def external_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    comp, od = _inputs(spark, data_dir)
    return M.external_margins(comp, od, P.year, P.first_year, P.last_year, P.external, P.jump_scale)


def build_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    comp, od = _inputs(spark, data_dir)
    return model_margins(comp, od, P, negative=True)


def balance_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced 2021 margins of the smoothed profile."""
    return model_margins(_wide_components(spark, data_dir), od_history(spark, data_dir), SMOOTHED,
                         negative=True)


def margin_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_check(build_margins(spark, data_dir))


def build_seed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_sum(od_history(spark, data_dir), P.first_year, P.last_year)


def build_seed_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return seed_mean(od_history(spark, data_dir), SMOOTHED.first_year, SMOOTHED.last_year,
                     SMOOTHED.seed_fill)


def align_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    comp, od = _inputs(spark, data_dir)
    seed, margins = model_inputs(spark, comp, od, P, negative=True)
    return align(seed, margins)


def _fit(spark: SparkSession, data_dir: str, p: Profile, comp: DataFrame | None = None) -> DataFrame:
    od = od_history(spark, data_dir)
    comp = components(spark, data_dir) if comp is None else comp
    return model_fit(spark, comp, od, p)


def ipf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed profile: fitted counts of every stratum."""
    return fitted_cells(_fit(spark, data_dir, SMOOTHED, _wide_components(spark, data_dir)))


def ipf_proportions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse profile: fitted shares rescaled to each outflow total."""
    return fitted_cells(_fit(spark, data_dir, P))


def ipf_fit_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_diagnostics(_fit(spark, data_dir, P))


def _history_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = history_window(od_history(spark, data_dir), 2022, 2022, non_null="value")
    return rows.select(*CELL, "value")


def integerise(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 flows rounded to whole numbers, keeping each stratum's total."""
    return round_whole(_history_2022(spark, data_dir), "value", CELL, STRATA, random_seed=42)


def quantise(spark: SparkSession, data_dir: str) -> DataFrame:
    """2022 flows rounded to multiples of 0.2, keeping each stratum's total."""
    return round_step(_history_2022(spark, data_dir), "value", CELL, STRATA, min_fraction=5, random_seed=42)


def model_flows_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: 2023 flows from 2014-2022 history, in steps of 0.2."""
    comp, od = _inputs(spark, data_dir)
    return run_model(spark, comp, od, FLAGSHIP, job_dir(spark, "model_flows_sparse", data_dir))


def model_flows_sparse_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job with the exact gross-flow step: external margins
    always meet the block's net without going negative, so strata whose
    block has no past inflow (or outflow) can still be fitted."""
    comp, od = _inputs(spark, data_dir)
    return run_model(spark, comp, od, replace(P, exact_gross=True), job_dir(spark, "model_flows_sparse_exact", data_dir))


def model_flows_whole_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job published as whole persons that keep zone totals."""
    comp, od = _inputs(spark, data_dir)
    return run_model(spark, comp, od, FLAGSHIP, job_dir(spark, "model_flows_whole_persons", data_dir),
                     publish=publish_whole)


def model_flows_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smoothed profile: 2021 flows from the 2018-2020 mean seed."""
    comp = _wide_components(spark, data_dir)
    return run_model(spark, comp, od_history(spark, data_dir), EARLIER,
                     job_dir(spark, "model_flows_smoothed", data_dir))


def model_flows_rolling_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship model for target years 2021-2023, each from the nine
    years before it; published flows of all years, partitioned by year."""
    comp, od = _inputs(spark, data_dir)
    root = job_dir(spark, "model_flows_rolling_years", data_dir)
    years = (2021, 2022, 2023)
    # The history windows overlap, so the history is de-duplicated and staged
    # once (partitioned by year); each run then prunes its nine years.
    stage_distinct(od.where(F.col("year").between(min(years) - 9, max(years) - 1)), f"{root}/history", ["year"])
    staged = read_staged(spark, f"{root}/history", od.schema)
    # The three runs are independent: submitting them from separate threads
    # lets the scheduler interleave their stages across the cluster.
    with ThreadPoolExecutor(max_workers=len(years)) as pool:
        parts = list(pool.map(
            lambda y: run_model(spark, comp, staged, replace(FLAGSHIP.for_year(y), history_distinct=True),
                                f"{root}/target={y}"), years))
    flows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    stage_table(flows, f"{root}/flows", ["year"])
    return spark.read.parquet(f"{root}/flows").select(
        "origin", "destination", "age", "sex", F.col("year").cast("int").alias("year"), "value")


def backtest_sparse_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 2022 from 2013-2021 and score the unrounded fit against the
    observed 2022 flows."""
    comp, od = _inputs(spark, data_dir)
    fitted = fitted_cells(model_fit(spark, comp, od, FLAGSHIP.for_year(2022)))
    observed = (history_window(od, 2022, 2022, non_null="value")
                .groupBy(*CELL).agg(F.sum("value").alias("value")))
    return backtest_score(fitted, observed)


def seed_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    comp, od = _inputs(spark, data_dir)
    history = history_window(od, P.first_year, P.last_year, non_null="value")
    return coverage(model_seed(od, P), model_margins(comp, od, P, negative=True), history, P.external)


def rounding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of publishing the flagship fit in steps of 0.2."""
    comp, od = _inputs(spark, data_dir)
    root = job_dir(spark, "rounding_impact", data_dir)
    fit_strata_out = model_fit(spark, comp, od, P)
    fit_strata_out.write.mode("overwrite").partitionBy("kind").parquet(f"{root}/fit")
    unrounded = spark.read.parquet(f"{root}/fit").where(F.col("kind") == "cell").select(*CELL, "value")
    published = round_step(unrounded, "value", CELL, STRATA, min_fraction=P.min_fraction,
                           random_seed=P.random_seed)
    return impact(unrounded, published)


def published_margin_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone of the flagship: target margins, fitted and published gross
    flows, the fit's error and the change that rounding makes."""
    comp, od = _inputs(spark, data_dir)
    root = job_dir(spark, "published_margin_drift", data_dir)
    seed, margins = model_inputs(spark, comp, od, FLAGSHIP)
    model_fit(spark, comp, od, FLAGSHIP, seed).write.mode("overwrite").partitionBy("kind").parquet(f"{root}/fit")
    unrounded = spark.read.parquet(f"{root}/fit").where(F.col("kind") == "cell").select(*CELL, "value")
    published = round_step(unrounded, "value", CELL, STRATA, min_fraction=P.min_fraction,
                           random_seed=P.random_seed)
    return drift(margins, unrounded, published)


def reuse_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship seed, reused from the work folder when it is complete and
    was built from the same inputs and parameters."""
    od = od_history(spark, data_dir)
    params = {"first_year": P.first_year, "last_year": P.last_year, "aggregate": "sum",
              "fill": 0.0, "source": f"{data_dir.rstrip('/')}/od_history.parquet"}
    window = od.where(F.col("year").between(P.first_year, P.last_year))
    return reuse_or_build(spark, job_dir(spark, "reuse_seed", data_dir) + "/seed", params, window,
                          lambda: seed_sum(od, P.first_year, P.last_year))
