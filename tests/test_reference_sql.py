"""Each query that has reference SQL returns the same rows as DuckDB running
that SQL, on the sf0.01 tables and on the small table with odd rows."""

from __future__ import annotations

import os

import pytest

from flowfit.plans import checks, model, relational, release
from flowfit.plans.sql import oracle_queries
from tests.compare import assert_same

QUERIES = {
    "filter_equal": relational.filter_equal,
    "filter_in": relational.filter_in,
    "filter_between": relational.filter_between,
    "filter_positive": relational.filter_positive,
    "drop_columns": relational.drop_columns,
    "rename_columns": relational.rename_columns,
    "derive_columns": relational.derive_columns,
    "cast_columns": relational.cast_columns,
    "unpivot_except": relational.unpivot_except,
    "unpivot_named": relational.unpivot_named,
    "pivot_wide": relational.pivot_wide,
    "expand_struct": relational.expand_struct,
    "complete_grid": relational.complete_grid,
    "join_left": relational.join_left,
    "join_fanout": relational.join_fanout,
    "group_sum_strict": relational.group_sum_strict,
    "group_sum_skip_nulls": relational.group_sum_skip_nulls,
    "group_mean": relational.group_mean,
    "distinct_strata": relational.distinct_strata,
    "top_per_group": relational.top_per_group,
    "group_transform": relational.group_transform,
    "sort_rows": relational.sort_rows,
    "union_by_name": relational.union_by_name,
    "split_suffix_year": relational.split_suffix_year,
    "recode_values": relational.recode_values,
    "round_values": relational.round_values,
    "poisson_loglik": relational.poisson_loglik_query,
    "tidy_components": release.tidy_components,
    "residual_net": model.residual_net,
    "baseline_flows": model.baseline_flows,
    "member_shares": model.member_shares,
    "fit_gross_to_net": model.fit_gross_to_net,
    "apportion_flows": model.apportion_flows,
    "external_margins": model.external_margins,
    "build_margins": model.build_margins,
    "balance_margins": model.balance_margins,
    "margin_totals_check": model.margin_totals_check,
    "build_seed_sum": model.build_seed_sum,
    "build_seed_mean": model.build_seed_mean,
    "align_inputs": model.align_inputs,
    "seed_coverage_report": model.seed_coverage_report,
    "validate_od_history": checks.validate_od_history,
    "zone_gross_flows": checks.zone_gross_flows,
    "validate_components_net": checks.validate_components_net,
    "reconcile_history_components": checks.reconcile_history_components,
    "stage_table": release.stage_table,
    "stage_od_history": release.stage_od_history,
    "sink_csv": release.sink_csv,
    "reuse_seed": model.reuse_seed,
    "integerise": model.integerise,
    "quantise": model.quantise,
}

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if n in QUERIES)


def test_every_sql_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/od_history.parquet"):
        pytest.skip(f"no tables in {data_dir}")
    assert_same(QUERIES[name](spark, data_dir), SQL[name], data_dir)
