"""Iterative proportional fitting: hand-worked cases and laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from flowfit.operators import ipf_kernel
from flowfit.operators.ipf import fit_diagnostics, fit_strata, fitted_cells, unlisted_flow
from flowfit.operators.ipf_distributed import fit_distributed
from flowfit.operators.ipf_kernel import ROWS_AT_ONCE, fit_in_parts, fit_stratum


def aligned_rows(seed, outs, ins, age=0, sex="f"):
    """Rows of one stratum in the aligned layout; zones are o0.. and d0.."""
    rows = []
    for i, row in enumerate(seed):
        for j, v in enumerate(row):
            if v > 0:
                rows.append(("cell", f"o{i}", f"d{j}", age, sex, float(v)))
    rows += [("out", f"o{i}", None, age, sex, float(v)) for i, v in enumerate(outs)]
    rows += [("in", None, f"d{j}", age, sex, float(v)) for j, v in enumerate(ins)]
    return rows


SCHEMA = "kind string, origin string, destination string, age int, sex string, value double"


def as_matrix(rows, n_o, n_d):
    m = np.zeros((n_o, n_d))
    for r in rows:
        m[int(r["origin"][1:]), int(r["destination"][1:])] = r["value"]
    return m


def run(spark, seed, outs, ins, mode="counts", **kw):
    df = spark.createDataFrame(aligned_rows(seed, outs, ins), SCHEMA)
    fit = fit_strata(df, mode, **kw).collect()
    cells = [r for r in fit if r["kind"] == "cell"]
    stat = [r for r in fit if r["kind"] == "stat"][0]
    return as_matrix(cells, len(outs), len(ins)), stat


CASES = [
    ([[1, 1], [1, 1]], [30, 70], [40, 60], [[12, 18], [28, 42]]),
    ([[1, 2], [3, 4]], [10, 10], [10, 10], [[4.494897, 5.505103], [5.505103, 4.494897]]),
    ([[0, 1, 1], [1, 0, 1], [1, 1, 0]], [10, 10, 10], [10, 10, 10], [[0, 5, 5], [5, 0, 5], [5, 5, 0]]),
    ([[1, 1], [1, 1]], [0, 100], [40, 60], [[0, 0], [40, 60]]),
]


@pytest.mark.parametrize("seed,outs,ins,expected", CASES)
def test_hand_worked_counts(spark, seed, outs, ins, expected):
    got, stat = run(spark, seed, outs, ins)
    assert np.allclose(got, expected, atol=1e-6)
    assert stat["converged"]


def test_unequal_totals_proportions_rescale_to_outflow(spark):
    got, _ = run(spark, [[1, 1], [1, 1]], [30, 70], [80, 120], mode="proportions")
    assert np.allclose(got, [[12, 18], [28, 42]], atol=1e-6)


def test_unequal_totals_counts_fail_naming_stratum(spark):
    with pytest.raises(PythonException, match="age=0.*unequal"):
        run(spark, [[1, 1], [1, 1]], [30, 70], [80, 120])


def test_negative_margin_fails_naming_stratum(spark):
    with pytest.raises(PythonException, match="age=0.*negative out margin"):
        run(spark, [[1, 1], [1, 1]], [-30, 130], [40, 60], mode="proportions")


def test_infeasible_margins_report_error():
    got = fit_stratum(_pdf([[0, 1], [1, 0]], [30, 70], [40, 60]), {"age": 0}, "counts", 0.0, 1e-10, 1000)
    stat = got[got.kind == "stat"].iloc[0]
    cells = got[got.kind == "cell"]
    assert np.allclose(sorted(cells.value), [40, 60])
    assert abs(stat.max_out_error - 30) < 1e-6


def test_destination_without_seed():
    got = fit_stratum(_pdf([[1, 0], [1, 0]], [30, 70], [40, 60]), {"age": 0}, "proportions", 0.0, 1e-10, 1000)
    cells = got[got.kind == "cell"].sort_values("origin")
    assert np.allclose(cells.value, [30, 70])


def test_large_strata_are_returned_in_parts():
    zones = int(ROWS_AT_ONCE ** 0.5) + 1
    pdf = _pdf(np.ones((zones, zones)).tolist(), [zones] * zones, [zones] * zones)
    parts = list(fit_in_parts(pdf, {"age": 0}, "counts", 0.0, 1e-10, 10))
    assert max(map(len, parts)) <= ROWS_AT_ONCE
    assert sum((part.kind == "cell").sum() for part in parts) == zones ** 2
    assert parts[-1].kind.tolist() == ["stat"]


def test_slow_case_hits_the_cap():
    got = fit_stratum(_pdf([[1, 1], [1, 0]], [1, 1], [1, 1]), {"age": 0}, "counts", 0.0, 1e-10, 50)
    stat = got[got.kind == "stat"].iloc[0]
    assert stat.sweeps == 50 and not stat.converged
    first = got[(got.origin == "o0") & (got.destination == "d0")].value.iloc[0]
    assert abs(first - 1 / 101) < 1e-9


def test_seed_fill_applies_on_grid_only():
    import pandas as pd
    pdf = pd.DataFrame({
        "kind": ["cell", "out", "out", "in", "in"],
        "origin": ["o0", "o0", "o1", None, None],
        "destination": ["d0", None, None, "d0", "d1"],
        "value": [2.0, 10.0, 10.0, 10.0, 10.0],
        "grid": [None, True, True, True, False],
    })
    got = fit_stratum(pdf, {"age": 0}, "counts", 0.01, 1e-10, 1000)
    cells = got[got.kind == "cell"]
    # d1 is off the grid: nothing can reach it, so column d1 stays empty
    assert set(cells.destination) == {"d0"}


def _pdf(seed, outs, ins):
    import pandas as pd
    rows = aligned_rows(seed, outs, ins)
    return pd.DataFrame(rows, columns=["kind", "origin", "destination", "age", "sex", "value"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.floats(0.1, 10), min_size=3, max_size=3), min_size=3, max_size=3),
       st.lists(st.integers(1, 50), min_size=3, max_size=3),
       st.floats(0.1, 100))
def test_laws(seed, outs, scale):
    ins = list(outs[1:]) + [outs[0]]
    base = fit_stratum(_pdf(seed, outs, ins), {"age": 0}, "counts", 0.0, 1e-12, 20000)
    scaled = fit_stratum(_pdf([[v * scale for v in r] for r in seed], outs, ins), {"age": 0}, "counts",
                         0.0, 1e-12, 20000)
    m = np.zeros((3, 3))
    for r in base[base.kind == "cell"].itertuples():
        m[int(r.origin[1:]), int(r.destination[1:])] = r.value
    assert np.allclose(m.sum(axis=1), outs, rtol=1e-6)
    assert np.allclose(m.sum(axis=0), ins, rtol=1e-6)
    s = np.array(seed)
    # odds ratios of the seed are kept
    assert np.isclose(m[0, 0] * m[1, 1] / (m[0, 1] * m[1, 0]), s[0, 0] * s[1, 1] / (s[0, 1] * s[1, 0]), rtol=1e-6)
    assert np.allclose(sorted(base[base.kind == "cell"].value), sorted(scaled[scaled.kind == "cell"].value),
                       rtol=1e-6)


def test_diagnostics_and_cells_from_one_fit(spark):
    df = spark.createDataFrame(aligned_rows([[1, 1], [1, 1]], [30, 70], [40, 60]), SCHEMA)
    fit = fit_strata(df, "counts").cache()
    assert fitted_cells(fit).count() == 4
    d = fit_diagnostics(fit).first()
    assert d["cells"] == 4 and d["converged"] and d["max_out_error"] < 1e-9


@pytest.mark.parametrize("mode", ["counts", "proportions"])
def test_distributed_agrees_with_per_task(spark, mode):
    seed = [[1, 2, 0], [3, 1, 1], [0, 1, 2]]
    outs = [10, 20, 30]
    ins = [20, 20, 20] if mode == "counts" else [5, 10, 20]
    rows = aligned_rows(seed, outs, ins) + aligned_rows([[1, 1], [1, 1]], [30, 70], [40, 60], age=1)
    df = spark.createDataFrame(rows, SCHEMA)
    grouped = fit_strata(df, mode, tol=1e-6, max_iter=4).collect()
    spread = fit_strata(df, mode, tol=1e-6, max_iter=4, max_cells_per_task=5).collect()

    def by_key(rs):
        return {(r["age"], r["kind"], r["origin"], r["destination"]): r for r in rs}

    g, d = by_key(grouped), by_key(spread)
    assert g.keys() == d.keys()
    for k, r in g.items():
        if k[1] == "cell":
            assert r["value"] == pytest.approx(d[k]["value"], rel=1e-9)
        else:
            assert (r["sweeps"], r["converged"], r["cells"]) == (d[k]["sweeps"], d[k]["converged"], d[k]["cells"])
            assert r["max_out_error"] == pytest.approx(d[k]["max_out_error"], abs=1e-7)


def test_distributed_folds_diverging_factors(spark):
    # The first row's only cell can't take its margin, so the factors never settle.
    df = spark.createDataFrame(aligned_rows([[1, 0], [1, 1]], [60, 40], [50, 50]), SCHEMA)
    one = {tuple(r)[:5]: r.value for r in fit_strata(df, "counts", max_iter=12).where("kind = 'cell'").collect()}
    spread = fit_distributed(df, "counts", 1e-10, 12, ["age", "sex"], fold_above=1.0).where("kind = 'cell'").collect()
    assert {tuple(r)[:5]: r.value for r in spread} == pytest.approx(one)


def test_distributed_sweeps_share_spark_jobs(spark):
    # Nearly separate pairs of zones: the fit needs hundreds of sweeps.
    df = spark.createDataFrame(aligned_rows([[1, 0.01], [0.01, 1]], [90, 10], [10, 90]), SCHEMA)
    context = spark.sparkContext

    def jobs(sweeps):
        context.setJobGroup(f"{sweeps} sweeps", "")
        fit = fit_distributed(df, "counts", 1e-10, sweeps, ["age", "sex"]).collect()
        context.setLocalProperty("spark.jobGroup.id", None)
        one_task = fit_strata(df, "counts", max_iter=sweeps).collect()
        cells = lambda rows: {(r.origin, r.destination): r.value for r in rows if r.kind == "cell"}
        assert cells(fit) == pytest.approx(cells(one_task))
        return len(context.statusTracker().getJobIdsForGroup(f"{sweeps} sweeps"))

    assert jobs(25) - jobs(5) < 20


@settings(max_examples=20, deadline=None)
@given(st.integers(0, 10_000), st.floats(0.2, 0.9))
def test_sparse_and_dense_sweeps_agree(seed, density):
    from flowfit.operators.ipf_kernel import _fit_dense, _fit_sparse
    rng = np.random.default_rng(seed)
    n_o, n_d = rng.integers(2, 12, size=2)
    s = np.where(rng.random((n_o, n_d)) < density, rng.random((n_o, n_d)) * 10, 0.0)
    out_t = rng.random(n_o) * (rng.random(n_o) > 0.1)
    in_t = rng.random(n_d) * (rng.random(n_d) > 0.1)
    out_t, in_t = out_t / max(out_t.sum(), 1e-12), in_t / max(in_t.sum(), 1e-12)
    dense, sweeps_d, conv_d = _fit_dense(s, out_t, in_t, 1e-10, 3000)
    r, c = np.nonzero(s)
    sparse, sweeps_s, conv_s = _fit_sparse(r, c, s[r, c], out_t, in_t, 1e-10, 3000)
    assert (sweeps_d, conv_d) == (sweeps_s, conv_s)
    assert np.allclose(dense[r, c], sparse, rtol=1e-9, atol=1e-12)


def test_nearly_empty_matrices_are_fitted_by_their_listed_cells(monkeypatch):
    rng = np.random.default_rng(5)
    seed = np.where(rng.random((600, 600)) < 0.01, rng.random((600, 600)), 0.0) + np.eye(600)
    outs, ins = rng.integers(1, 50, 600), rng.integers(1, 50, 600)
    stratum = pd.DataFrame(aligned_rows(seed, outs, ins), columns=["kind", "origin", "destination", "age", "sex", "value"])
    x, sweeps, _ = ipf_kernel._fit_dense(seed, outs / outs.sum(), ins / ins.sum(), 1e-8, 500)

    monkeypatch.setattr(ipf_kernel, "_fit_dense", None)  # a matrix would fail
    monkeypatch.setattr(ipf_kernel, "CELLS_AT_ONCE", 1000)
    fit = fit_stratum(stratum, {"age": 0, "sex": "f"}, "proportions", 0.0, 1e-8, 500)
    cells = fit[fit["kind"] == "cell"]
    fitted = np.zeros((600, 600))
    fitted[cells["origin"].str[1:].astype(int), cells["destination"].str[1:].astype(int)] = cells["value"]
    assert np.allclose(fitted, x * outs.sum(), rtol=1e-9, atol=1e-12)
    assert fit[fit["kind"] == "stat"]["sweeps"].tolist() == [sweeps]


@pytest.mark.parametrize("mode", ["counts", "proportions"])
def test_factors_of_a_filled_seed_give_the_cells_of_its_matrix(spark, mode):
    rng = np.random.default_rng(3)
    n_o, n_d = 7, 9
    seed = np.where(rng.random((n_o, n_d)) < 0.3, rng.integers(1, 9, (n_o, n_d)), 0)
    outs, ins = rng.integers(0, 50, n_o), rng.integers(1, 50, n_d)
    if mode == "counts":
        ins[0] += max(0, outs.sum() - ins.sum())
        outs[0] += ins.sum() - outs.sum()
    rows = aligned_rows(seed, outs, ins) + aligned_rows([[1, 1], [1, 1]], [30, 70], [40, 60], age=1)
    rows += [("cell", "o1", f"d{j}", 0, "f", 0.0) for j in np.flatnonzero(seed[1] == 0)[:2]]  # observed zeros
    grid = lambda r: None if r[0] == "cell" else (r[1] or r[2]) not in ("o5", "d8") or r[3] == 1
    rows = [r for r in rows if "o5" != r[1] and "d8" != r[2] or r[0] != "cell"]
    df = spark.createDataFrame([(*r, grid(r)) for r in rows], SCHEMA + ", grid boolean")
    by_key = lambda fit: {(r["age"], r["kind"], r["origin"], r["destination"]): r for r in fit.collect()}
    matrix = by_key(fit_strata(df, mode, 0.01, max_iter=500))
    factors = by_key(fit_strata(df, mode, 0.01, max_iter=500, dense_limit=10))
    assert matrix.keys() == factors.keys()
    for k, r in matrix.items():
        if k[1] == "cell":
            assert factors[k]["value"] == pytest.approx(r["value"], rel=1e-7)
        else:
            assert (factors[k]["converged"], factors[k]["cells"]) == (r["converged"], r["cells"])
            assert factors[k]["max_out_error"] == pytest.approx(r["max_out_error"], abs=1e-7)


@pytest.mark.parametrize("fill", [0.0, 0.01])
def test_many_zones_with_few_cells_fit_one_task(fill):
    import pandas as pd
    n = 5000
    rng = np.random.default_rng(1)
    zone = np.arange(n)
    pairs = pd.DataFrame({"o": np.r_[zone, rng.integers(0, n, 4 * n)], "d": np.r_[zone[::-1], rng.integers(0, n, 4 * n)]})
    pairs = pairs.drop_duplicates()
    values = rng.integers(1, 20, len(pairs)).astype(float)
    outs = np.bincount(pairs.o, values, n) + 1
    ins = np.bincount(pairs.d, values, n) + 1
    pdf = pd.DataFrame({"kind": np.repeat(["cell", "out", "in"], [len(pairs), n, n]),
                        "origin": np.r_[pairs.o, zone, np.full(n, -1)], "destination": np.r_[pairs.d, np.full(n, -1), zone],
                        "value": np.r_[values, outs, ins]})
    got = fit_stratum(pdf, {"age": 0}, "counts", fill, 1e-6, 200)
    stat = got[got.kind == "stat"].iloc[0]
    assert stat.max_in_error < 1e-6 and stat.max_out_error < 1
    if fill:
        a, b = (got[got.kind == k].value.to_numpy(float) for k in ("out", "in"))
        seed = np.full((n, n), fill)
        seed[pairs.o, pairs.d] = values
        assert np.allclose(b * (a @ seed), ins)


@pytest.mark.parametrize("limit", [10, 1000])
def test_listed_cells_and_the_rest_of_the_flow(spark, limit):
    rng = np.random.default_rng(5)
    seed = np.where(rng.random((6, 8)) < 0.4, rng.integers(1, 9, (6, 8)), 0)
    rows = aligned_rows(seed, rng.integers(1, 50, 6), rng.integers(1, 50, 8))
    df = spark.createDataFrame(rows, SCHEMA)
    fit = lambda **kw: fit_strata(df, "proportions", 0.01, max_iter=500, dense_limit=limit, **kw)
    cells = lambda rows: {(r["origin"], r["destination"]): r["value"] for r in rows.where("kind = 'cell'").collect()}
    whole, some = cells(fit()), cells(fit(listed_only=True))
    assert len(whole) == 48 and some.keys() == {(r[1], r[2]) for r in rows if r[0] == "cell"}
    assert some == pytest.approx({k: whole[k] for k in some}, rel=1e-9)
    margins = df.where("kind = 'out'").withColumn("direction", F.col("kind"))
    rest = unlisted_flow(fit(listed_only=True), margins).first()["unlisted"]
    assert rest == pytest.approx(sum(v for k, v in whole.items() if k not in some), rel=1e-9)
    assert unlisted_flow(fit(), margins).isEmpty()


def test_a_fit_takes_little_more_memory_than_its_cells():
    import tracemalloc

    import pandas as pd
    zones, n = 3000, 1_000_000
    rng = np.random.default_rng(2)
    origin, destination = rng.integers(0, zones, n), rng.integers(0, zones, n)
    ends = pd.DataFrame({"kind": np.repeat(["out", "in"], zones), "origin": np.r_[:zones, np.full(zones, -1)],
                         "destination": np.r_[np.full(zones, -1), :zones], "value": 1.0})

    def parts():
        yield ends
        for i in range(0, n, 10_000):
            some = slice(i, i + 10_000)
            yield pd.DataFrame({"kind": "cell", "origin": origin[some], "destination": destination[some], "value": 1.0})

    tracemalloc.start()
    rows = sum(len(part) for part in fit_in_parts(parts(), {"age": 0}, "proportions", 0.0, 1e-6, 3))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == n + 1 and peak < 60 * n
