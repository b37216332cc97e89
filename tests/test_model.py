"""End to end on a hand-worked example: two reporting zones (A, B) and two
external zones (X, Y), one stratum."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flowfit.operators.seed import build_seed_mean, build_seed_sum
from flowfit.plans.profiles import SMOOTHED, SPARSE, run_model

SMALL = replace(SMOOTHED, year=2021, first_year=2019, last_year=2020, external=("X", "Y"))
SMALL_SPARSE = replace(SPARSE, year=2021, first_year=2019, last_year=2020, external=("X", "Y"))


def test_seeds(worked):
    _, od = worked
    mean = {(r["origin"], r["destination"]): r["value"] for r in build_seed_mean(od, 2019, 2020).collect()}
    assert mean[("A", "B")] == 60 and mean[("B", "Y")] == 10
    total = {(r["origin"], r["destination"]): r["value"] for r in build_seed_sum(od, 2019, 2020).collect()}
    assert len(total) == 10 and total[("A", "B")] == 120


@pytest.mark.parametrize("profile,total,step", [(SMALL, 295, 0.1), (SMALL_SPARSE, 296, 0.2)])
def test_whole_job(spark, worked, tmp_path, profile, total, step):
    comp, od = worked
    flows = run_model(spark, comp, od, profile, str(tmp_path))
    rows = flows.collect()
    assert sum(r["value"] for r in rows) == pytest.approx(total)
    for r in rows:
        assert r["value"] > 0 and abs(r["value"] / step - round(r["value"] / step)) < 1e-9
        assert r["year"] == 2021
    if profile is SMALL_SPARSE:
        observed = {(r["origin"], r["destination"]) for r in od.collect()}
        assert {(r["origin"], r["destination"]) for r in rows} <= observed
    # staged outputs: seed, fit with diagnostics, CSV
    fit = flows.sparkSession.read.parquet(str(tmp_path / "fit"))
    assert fit.where(F.col("kind") == "stat").count() == 1
    assert flows.sparkSession.read.option("header", True).csv(str(tmp_path / "flows_csv")).count() == len(rows)


def test_second_run_reuses_the_seed_until_the_history_changes(spark, worked, tmp_path):
    comp, od = worked
    seed_files = lambda: {f.name for f in (tmp_path / "seed").glob("*.parquet")}
    run = lambda history: {tuple(r) for r in run_model(spark, comp, history, SMALL_SPARSE, str(tmp_path),
                                                       reuse_seed=True).collect()}
    first, written = run(od), seed_files()
    assert run(od) == first and seed_files() == written
    run(od.where("origin != 'A' or destination != 'Y'"))
    assert not seed_files() & written


@pytest.mark.parametrize("profile", [SMALL, SMALL_SPARSE])
def test_no_flow_of_a_zone_to_itself(spark, worked, tmp_path, profile):
    comp, od = worked
    own = spark.createDataFrame([("A", "A", 0, "female", 2020, 90.0)], od.schema)
    to_itself = lambda p: run_model(spark, comp, od.union(own), p, str(tmp_path / str(p.exclude_diagonal))).where(
        "origin = destination").count()
    assert to_itself(profile) > 0 and to_itself(replace(profile, exclude_diagonal=True)) == 0
