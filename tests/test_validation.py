"""The fit's inputs are checked: null keys and strata with margins but no
seed fail at run time, naming the row or the stratum."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from flowfit.operators.history import reject_bad_rows
from flowfit.operators.seed import align_inputs
from flowfit.plans import model
from flowfit.plans.profiles import SPARSE, run_model

HISTORY = "origin string, destination string, age int, sex string, year int, value double"


def test_null_key_is_rejected(spark):
    od = spark.createDataFrame([("A", "B", 0, "f", 2020, 1.0), (None, "B", 1, "m", 2020, 2.0)], HISTORY)
    checked = reject_bad_rows(od, ["origin", "destination", "age", "sex", "year"], "history")
    with pytest.raises(PySparkException, match="null key"):
        checked.collect()


def test_margins_without_seed_fail_naming_the_stratum(spark):
    seed = spark.createDataFrame([("A", "B", 0, "f", 3.0)],
                                 "origin string, destination string, age int, sex string, value double")
    margins = spark.createDataFrame(
        [("out", "A", 0, "f", 3), ("in", "B", 0, "f", 3), ("out", "A", 7, "m", 5), ("in", "B", 7, "m", 5)],
        "direction string, zone string, age int, sex string, value long")
    with pytest.raises(PySparkException, match='"age":7'):
        align_inputs(seed, margins).collect()


def test_seed_strata_without_margins_give_no_rows(spark):
    seed = spark.createDataFrame([("A", "B", 0, "f", 3.0), ("A", "B", 9, "m", 1.0)],
                                 "origin string, destination string, age int, sex string, value double")
    margins = spark.createDataFrame([("out", "A", 0, "f", 3), ("in", "C", 0, "f", 3)],
                                    "direction string, zone string, age int, sex string, value long")
    rows = align_inputs(seed, margins).collect()
    assert {r["age"] for r in rows} == {0}
    kinds = sorted((r["kind"], r["origin"], r["destination"], r["value"]) for r in rows)
    # B is a destination of the seed without an in margin, C has a margin but no seed cell
    assert kinds == [("cell", "A", "B", 3.0), ("in", None, "B", 0.0), ("in", None, "C", 3.0),
                     ("out", "A", None, 3.0)]
    assert align_inputs(seed, margins).where(F.col("kind") == "cell").count() == 1


def test_filled_grid_needs_no_history_of_the_stratum(spark):
    """(0, m) and (7, f) have no history, but each age and sex has some."""
    seed = spark.createDataFrame([("A", "B", 0, "f", 3.0), ("A", "B", 7, "m", 3.0)],
                                 "origin string, destination string, age int, sex string, value double")
    margins = "direction string, zone string, age int, sex string, value long"
    seen = spark.createDataFrame([("out", "A", 0, "m", 3), ("in", "B", 0, "m", 3)], margins)
    assert align_inputs(seed, seen, seed_fill=0.01).count() == 2
    unseen = spark.createDataFrame([("out", "A", 8, "m", 3), ("in", "B", 8, "m", 3)], margins)
    with pytest.raises(PySparkException, match='"age":8'):
        align_inputs(seed, unseen, seed_fill=0.01).collect()


@pytest.mark.parametrize("table, row", [
    ("history", ("A", "B", 0, "female", 2020, -5.0)), ("history", ("A", "B", 0, "female", 2020, float("nan"))),
    ("history", ("A", None, 0, "female", 2020, 1.0)), ("components", ("A", 0, "female", 2021, "internal_in", float("nan"))),
    ("components", (None, 0, "female", 2021, "internal_out", 3.0)),
    ("components", ("A", 0, "female", 2021, "internal_out", -3.0))])
def test_model_rejects_bad_rows_naming_the_stratum(spark, worked, tmp_path, table, row):
    """Rows damaged for the test: negative, not a number, or without a key."""
    comp, od = worked
    extra = spark.createDataFrame([row], (od if table == "history" else comp).schema)
    comp, od = (comp, od.unionByName(extra)) if table == "history" else (comp.unionByName(extra), od)
    with pytest.raises(PySparkException, match='"age":0,"sex":"female"'):
        run_model(spark, comp, od, SPARSE.for_year(2021, 2), str(tmp_path)).collect()


def test_fitted_counts_fail_on_a_negative_margin(spark, medium_dir):
    """The external block has no past inflow in this stratum, and the plain
    search then makes its outflow negative."""
    with pytest.raises(PySparkException, match="age=86, sex='male': negative out margin"):
        model.ipf_counts(spark, medium_dir).count()


@pytest.mark.parametrize("job", [model.model_flows_smoothed, model.model_flows_sparse])
def test_published_runs_avoid_negative_margins(spark, small_dir, medium_dir, job):
    """Both folders give results that stay readable side by side."""
    first, second = job(spark, small_dir), job(spark, medium_dir)
    assert first.count() > 0 and second.count() > 0 and first.where("value <= 0").count() == 0
