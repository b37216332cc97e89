"""Named queries for the relational building blocks of the job.

Each function takes a session and the folder holding the tables and returns
a DataFrame; the work is plain Spark calls, so filters and projections reach
the Parquet scans and aggregates combine map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowfit.functions.aggregates import mean_strict, sum_skip_nulls, sum_strict
from flowfit.functions.scalars import measure_component, measure_year, poisson_loglik, recode
from flowfit.operators.history import CELL, STRATA, history_window
from flowfit.operators.margins import IN, NET, OUT, residual_net
from flowfit.operators.reshape import (
    WIDE_IDS, complete_grid as grid_of, expand_struct as spread, pivot_wide as pivot,
    tidy_components as tidy, unpivot_except as melt_except, unpivot_named as melt_named)
from flowfit.operators.tables import sort_with_position, top_rows
from flowfit.plans.profiles import EXTERNAL_ZONES, SPARSE, WIDE_SOURCE
from flowfit.sources.tables import components, components_wide, od_history



def filter_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of 2019 for sex 'female' (case-sensitive)."""
    return od_history(spark, data_dir).where((F.col("year") == 2019) & (F.col("sex") == "female"))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component rows that are inflows or outflows."""
    return components(spark, data_dir).where(F.col("component").isin(IN, OUT))


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows of 2014-2022, both ends included."""
    return od_history(spark, data_dir).where(F.col("year").between(2014, 2022))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a strictly positive value; NaN counts as missing
    (Spark orders NaN above every number, so it is excluded explicitly)."""
    v = F.col("value")
    return od_history(spark, data_dir).where((v > 0) & ~F.isnan(v))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return components(spark, data_dir).drop("zone_name", "source")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renames origin/destination to the published names; a rename of an
    absent column is ignored."""
    return od_history(spark, data_dir).withColumnsRenamed(
        {"origin": "gss_out", "destination": "gss_in", "gss_code": "zone"})


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chained derived columns: each sees the ones before it."""
    return (od_history(spark, data_dir)
            .withColumn("scaled", F.col("value") * 5)
            .withColumn("whole", F.floor("scaled"))
            .withColumn("remainder", F.col("scaled") - F.col("whole"))
            .withColumn("label", F.lit("history")))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins-style casts: identifiers to text, value truncated to a whole
    number (null stays null)."""
    return components(spark, data_dir).select(
        "zone", F.col("age").cast("string").alias("age"), "sex",
        F.col("year").cast("string").alias("year"), "component",
        F.col("value").cast("long").alias("value"))


def unpivot_except(spark: SparkSession, data_dir: str) -> DataFrame:
    return melt_except(components_wide(spark, data_dir), WIDE_IDS)


def unpivot_named(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["internal_in_2021", "internal_out_2021", "internal_net_2021"]
    return melt_named(components_wide(spark, data_dir), ["ladcode21", "sex", "age"], cols,
                      "component", "value", strip_suffix="_2021")


def _block_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    od = od_history(spark, data_dir)
    return history_window(od, SPARSE.first_year, SPARSE.last_year, non_null="value")


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum, the summed inflow of each external zone as its own column."""
    rows = _block_rows(spark, data_dir).where(F.col("destination").isin(*EXTERNAL_ZONES))
    return pivot(rows, STRATA, "destination", EXTERNAL_ZONES)


def expand_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stratum, the external block's (inflow, outflow) pair spread into
    two columns."""
    ext = list(EXTERNAL_ZONES)
    rows = _block_rows(spark, data_dir)
    pairs = rows.groupBy(*STRATA).agg(F.struct(
        F.coalesce(F.sum(F.when(F.col("destination").isin(ext), F.col("value"))), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.sum(F.when(F.col("origin").isin(ext), F.col("value"))), F.lit(0.0)).alias("outflow"),
    ).alias("pair"))
    return spread(pairs, "pair")


def complete_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = (components(spark, data_dir).where(F.col("component") == IN)
            .select("zone", "age", "sex", "year", "value").distinct())
    return grid_of(rows, ["zone", "age", "sex", "year"], "value", 0.0)


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    comp = components(spark, data_dir).where(F.col("year") == 2023)
    left = comp.where(F.col("component") == IN).select(
        "zone", "age", "sex", F.col("value").alias("internal_in")).distinct()
    right = comp.where(F.col("component") == OUT).select(
        "zone", "age", "sex", F.col("value").alias("internal_out")).distinct()
    return left.join(right, ["zone", "age", "sex"], "left")


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stratum's residual net fanned out to the zones of the stratum."""
    comp = components(spark, data_dir)
    left = residual_net(comp, 2023, EXTERNAL_ZONES).select(*STRATA, "target_net")
    right = (comp.where((F.col("year") == 2023) & (F.col("component") == NET))
             .select("zone", *STRATA, "value").distinct())
    return left.join(right, list(STRATA), "left").select(*STRATA, "zone", "value", "target_net")


def group_sum_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = components(spark, data_dir).where(F.col("component") == NET)
    return rows.groupBy("age", "sex", "year").agg(sum_strict("value").alias("total"))


def group_sum_skip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = od_history(spark, data_dir).where(F.col("year").between(2014, 2022))
    return rows.groupBy(*CELL).agg(sum_skip_nulls("value").alias("total"))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    first, last = 2018, 2020
    rows = od_history(spark, data_dir).where(F.col("year").between(first, last))
    # a flag per year instead of a distinct count, which would shuffle the rows twice
    seen = [F.max((F.col("year") == year).cast("long")) for year in range(first, last + 1)]
    return rows.groupBy(*CELL).agg(mean_strict("value").alias("mean_value"), sum(seen[1:], seen[0]).alias("years"))


def distinct_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    return od_history(spark, data_dir).select(*STRATA).distinct()


def top_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with the largest 2021 outflow of each stratum, ties kept."""
    wide = components_wide(spark, data_dir).where(F.col("internal_out_2021").isNotNull())
    rows = wide.select(F.col("ladcode21").alias("zone"), "age", recode("sex").alias("sex"),
                       F.col("internal_out_2021").alias("value"))
    return top_rows(rows, STRATA, "value")


def group_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each 2022 flow's share of its stratum total."""
    rows = history_window(od_history(spark, data_dir), 2022, 2022, non_null="value").drop("year")
    totals = rows.groupBy(*STRATA).agg(F.sum("value").alias("stratum_total"))
    return (rows.join(totals, list(STRATA))
            .select(*CELL, "value", "stratum_total",
                    F.when(F.col("stratum_total") != 0, F.col("value") / F.col("stratum_total"))
                    .alias("share")))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """2023 inflow rows sorted by sex, age (as a number) and zone, with each
    row's position."""
    rows = (components(spark, data_dir)
            .where((F.col("year") == 2023) & (F.col("component") == IN))
            .select("zone", "age", "sex", "value"))
    ranked = sort_with_position(rows, ["sex", "age", "zone"])
    return ranked.select("position", "zone", "age", "sex", "value")


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidied wide release and the long release of 2021, by name."""
    wide = tidy(components_wide(spark, data_dir), WIDE_SOURCE).where(F.col("year") == 2021)
    long = components(spark, data_dir).where(F.col("year") == 2021)
    return wide.unionByName(long, allowMissingColumns=True)


def split_suffix_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure names of the wide release split into component and year."""
    names = melt_except(components_wide(spark, data_dir), WIDE_IDS).select("measure").distinct()
    return names.select("measure", measure_component("measure").alias("component"),
                        measure_year("measure").alias("year"))


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    wide = components_wide(spark, data_dir)
    return wide.select("ladcode21", "sex", "age", recode("sex").alias("sex_label"))


def _distinct_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    return od_history(spark, data_dir).where(F.col("value").isNotNull()).distinct()


def round_values(spark: SparkSession, data_dir: str) -> DataFrame:
    v = F.col("value")
    return _distinct_valued(spark, data_dir).select(
        "origin", "destination", "age", "sex", "year", "value",
        F.bround(v, 0).alias("rounded"), F.floor(v).alias("floor_value"),
        F.ceil(v).alias("ceil_value"), (v - F.floor(v)).alias("remainder"),
        F.abs(v).alias("abs_value"), F.signum(v).cast("int").alias("sign"))


def poisson_loglik_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson log-likelihood of each flow's rounded count at the flow."""
    k = F.bround(F.col("value"), 0).cast("long")
    return _distinct_valued(spark, data_dir).select(
        "origin", "destination", "age", "sex", "year", k.alias("k"), F.col("value").alias("rate"),
        poisson_loglik(k, F.col("value")).alias("loglik"))
