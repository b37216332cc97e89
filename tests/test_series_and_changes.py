"""Breaks in series, chains of boundary changes, and a seed that follows
corrections, against plain versions."""

from __future__ import annotations

import itertools
import random
import time

import numpy as np
import pytest

from flowfit.operators.breaks import level_runs, series_breaks


def _full_search(x):
    n, v = len(x), np.mean(np.diff(x) ** 2) / 2
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            ends = [0, *cuts, n]
            cost = sum(np.sum((x[a:b] - x[a:b].mean()) ** 2) for a, b in zip(ends, ends[1:])) + 2 * v * np.log(n) * k
            options.append((round(cost, 12), k, cuts))
    cuts = [0, *min(options)[2], n]
    return list(zip(cuts, cuts[1:]))


def test_breaks_equal_a_full_search():
    rng = np.random.default_rng(0)
    for k in range(60):
        n = 2 + k % 9
        x = rng.normal(0, 0.2, n) + np.repeat(rng.integers(0, 3, 5), 3)[:n] if k % 4 else np.full(n, 0.3) + (np.arange(n) >= n // 2)
        assert level_runs(x) == _full_search(x)
    assert level_runs(np.array([0.5])) == [(0, 1)] and level_runs(np.full(7, 0.1)) == [(0, 7)]


def test_runs_of_shares(spark):
    level = lambda z, y: 1.0 if z == "B" or y < 2017 else 3.0
    rows = [(z, age, "f", y, "internal_in", scale * level(z, y)) for z in "ABC" for age in (0, 1)
            for y, scale in zip(range(2012, 2022), itertools.cycle((1.0, 5.0)))]
    rows += [rows[0], ("A", 2, "f", 2012, "internal_in", None), ("A", 2, "f", 2012, "internal_in", float("nan")),
             ("A", 0, "f", 2012, "births", 9.0), ("A", 0, "f", 2011, "internal_in", 0.0)]
    got = series_breaks(spark.createDataFrame(rows, "zone string, age int, sex string, year int, component string, value double"),
                        ["internal_in"]).collect()
    assert {(r.zone, r.first_year, r.last_year) for r in got} == {(z, *y) for z in "ABC" for y in ((2012, 2016), (2017, 2021))}
    assert {round(r.mean_share, 9) for r in got if r.zone == "B"} == {round(1 / 3, 9), round(1 / 7, 9)}


CHANGES = "old_zone string, new_zone string, share double"


FEED = "origin string, destination string, age int, sex string, year int, value double, revision int, withdrawn boolean"
