"""Physical plans: filters reach the Parquet scans and unused columns are
not read."""

from __future__ import annotations

import contextlib
import io
import re

from flowfit.operators.margins import block_sums
from flowfit.plans import model, relational
from flowfit.plans.profiles import SPARSE, model_margins
from flowfit.sources.tables import components, od_history


def formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*?>)", plan)


def test_seed_pushes_the_year_window(spark, small_dir):
    plan = formatted(model.build_seed_sum(spark, small_dir))
    assert "GreaterThanOrEqual(year,2014)" in plan and "LessThanOrEqual(year,2022)" in plan


def test_residual_net_prunes_names_and_sources(spark, small_dir):
    plan = formatted(model.residual_net(spark, small_dir))
    schemas = read_schemas(plan)
    assert schemas and all("zone_name" not in s and "source" not in s for s in schemas)
    assert "EqualTo(component,internal_net)" in plan


def test_block_sums_read_only_rows_touching_the_block(spark, small_dir):
    plan = formatted(block_sums(od_history(spark, small_dir), 2014, 2022, ("X90000001", "X90000002")))
    assert "Or(In(origin, [X90000001,X90000002]),In(destination, [X90000001,X90000002]))" in plan


def test_filters_are_pushed(spark, small_dir):
    plan = formatted(relational.filter_equal(spark, small_dir))
    assert "EqualTo(year,2019)" in plan and "EqualTo(sex,female)" in plan


def test_history_strata_reads_few_columns(spark, small_dir):
    plan = formatted(relational.distinct_strata(spark, small_dir))
    assert read_schemas(plan) == ["struct<age:int,sex:string>"]


def test_model_margins_read_only_rows_touching_the_block(spark, small_dir):
    plan = formatted(model_margins(components(spark, small_dir), od_history(spark, small_dir), SPARSE))
    assert "In(origin, [X90000001,X90000002])" in plan


def test_rounding_leaves_rows_where_they_are(spark, small_dir):
    """The last join is with a broadcast table of one row per stratum."""
    plan = formatted(model.quantise(spark, small_dir))
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
