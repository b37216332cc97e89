"""Results stay whole and right when one key holds a large share of rows:
a hot group of copies, a hot zone and a hot stratum."""

from __future__ import annotations

import random
from flowfit.operators.seed import build_seed_sum

HISTORY = "origin string, destination string, age int, sex string, year int, value double"


def test_hot_copy_group_counts_once(spark):
    rows = [("M", "A", 0, "f", 2020, 2.5)] * 3000 + [("B", "A", 0, "f", 2020, 1.0), ("M", "A", 0, "f", 2021, 1.5)]
    od = spark.createDataFrame(rows, HISTORY).repartition(8)
    seed = {(r["origin"], r["destination"]): r["value"] for r in build_seed_sum(od, 2020, 2021).collect()}
    assert seed == {("M", "A"): 4.0, ("B", "A"): 1.0}
