"""Hand-worked cases for the external-margin steps."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from flowfit.operators import margins as M
from flowfit.plans.profiles import model_margins

# (base_in, base_out, target_net) -> (inflow, outflow), worked by hand.
GROSS_CASES = [
    (100, 80, 20, 100, 80),     # already on target
    (-100, 80, 20, 100, 80),    # signs of the bases are dropped
    (100, 80, 30, 105, 75),     # out -3, in +2, in +2, out -1, in +1, out -1
    (100, 80, 21, 100, 80),     # step budget of 0: ends one short
    (100, 80, 22, 100, 79),     # one step, one short
    (2.5, 1.5, 0, 2, 2),        # halves round to even
    (0, 0, 8, 0, -8),           # both moves impossible: the outflow goes negative
    (0, 0, -8, 0, 8),
]


def test_fit_gross_to_net_cases(spark):
    rows = [(i, float(a), float(b), float(t)) for i, (a, b, t, _, _) in enumerate(GROSS_CASES)]
    df = spark.createDataFrame(rows, "id int, base_in double, base_out double, target_net double")
    got = {r["id"]: (r["inflow"], r["outflow"]) for r in M.fit_gross_to_net(df).collect()}
    for i, (_, _, _, inflow, outflow) in enumerate(GROSS_CASES):
        assert got[i] == (inflow, outflow), GROSS_CASES[i]


def test_fit_gross_exact_meets_net_without_negatives(spark):
    rows = [(float(a), float(b), float(t)) for a, b, t, _, _ in GROSS_CASES] + [(3.0, 0.0, -50.0), (0.0, 7.0, 40.0)]
    df = spark.createDataFrame(rows, "base_in double, base_out double, target_net double")
    for r in M.fit_gross_to_net(df, exact=True).collect():
        assert r["net_gap"] == 0
        assert r["inflow"] >= 0 and r["outflow"] >= 0


def test_fit_gross_long_gap_terminates(spark):
    df = spark.createDataFrame([(1e9, 2e9, 5e9)], "base_in double, base_out double, target_net double")
    r = M.fit_gross_to_net(df).first()
    assert abs(r["net_gap"]) <= 1


def _history(spark, rows):
    return spark.createDataFrame(rows, "origin string, destination string, age int, sex string, "
                                       "year int, value double")


EXT = ("X", "Y")


def test_worked_example_steps(spark, worked):
    comp, od = worked
    net = M.residual_net(comp, 2021, EXT).first()
    assert net["target_net"] == 30
    base = M.baseline_flows(od, 2019, 2020, EXT).first()
    assert (base["base_in"], base["base_out"]) == (100.0, 80.0)
    shares = {r["zone"]: (r["in_share"], r["out_share"])
              for r in M.member_shares(od, 2019, 2020, EXT).collect()}
    assert shares == {"X": (0.75, 0.5), "Y": (0.25, 0.5)}
    ext = M.external_margins(comp, od, 2021, 2019, 2020, EXT)
    got = {(r["zone"], r["component"]): r["value"] for r in ext.collect()}
    assert got == {("X", "internal_in"): 79, ("X", "internal_out"): 38, ("X", "internal_net"): 41,
                   ("Y", "internal_in"): 26, ("Y", "internal_out"): 38, ("Y", "internal_net"): -12}
    margins = M.build_margins(comp, ext, 2021)
    totals = {r["direction"]: r["t"] for r in margins.groupBy("direction").agg(F.sum("value").alias("t")).collect()}
    assert totals == {"in": 295, "out": 296}
    balanced = {(r["direction"], r["zone"]): r["value"] for r in M.balance_margins(margins).collect()}
    assert balanced[("out", "A")] == 129


def test_member_without_rows_has_zero_share(spark):
    od = _history(spark, [("A", "X", 0, "male", 2020, 5.0), ("X", "A", 0, "male", 2020, 2.0)])
    shares = {r["zone"]: (r["in_share"], r["out_share"]) for r in M.member_shares(od, 2020, 2020, EXT).collect()}
    assert shares == {"X": (1.0, 1.0), "Y": (0.0, 0.0)}


def test_block_without_rows_splits_equally(spark):
    od = _history(spark, [("A", "B", 0, "male", 2020, 5.0)])
    shares = {r["zone"]: (r["in_share"], r["out_share"]) for r in M.member_shares(od, 2020, 2020, EXT).collect()}
    assert shares == {"X": (0.5, 0.5), "Y": (0.5, 0.5)}
    base = M.baseline_flows(od, 2020, 2020, EXT).first()
    assert (base["base_in"], base["base_out"]) == (0.0, 0.0)


@pytest.mark.parametrize("outs,total_in,expected", [
    ((50, 30, 10), 93, (53, 30, 10)),
    ((50, 30, 10), 88, (48, 30, 10)),
    ((40, 40, 10), 93, (43, 40, 10)),   # tie: only the lowest zone code changes
])
def test_balance_margins(spark, outs, total_in, expected):
    rows = [("out", z, 0, "f", v) for z, v in zip("ABC", outs)] + [("in", "A", 0, "f", total_in)]
    df = spark.createDataFrame(rows, "direction string, zone string, age int, sex string, value long")
    got = {r["zone"]: r["value"] for r in M.balance_margins(df).where("direction = 'out'").collect()}
    assert tuple(got[z] for z in "ABC") == expected
