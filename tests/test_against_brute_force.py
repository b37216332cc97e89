"""Queries without reference SQL checked against plain-Python versions on
the project's tables: release-file parsing and the flagship fit."""

from __future__ import annotations

import csv
import io
import os
import zipfile
from dataclasses import replace

import duckdb
import numpy as np
import pandas as pd
import pytest

from flowfit.plans import model, release
from flowfit.plans.profiles import run_model
from flowfit.plans.sql import oracle_queries

IDS = ("ladcode21", "ladname21", "country", "sex", "age")


def _parse(text: str):
    reader = csv.DictReader(io.StringIO(text, newline=""))
    for row in reader:
        yield {k: (None if v in ("NA", "") else v) for k, v in row.items()}


def _documents(data_dir):
    con = duckdb.connect()
    files = con.execute(f"SELECT file_name, content FROM read_parquet('{data_dir}/release_files.parquet')").fetchall()
    for name, content in files:
        if name.lower().endswith(".csv"):
            yield name, None, bytes(content).decode("utf-8")
        elif name.lower().endswith(".zip"):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                for member in z.namelist():
                    if member.lower().endswith(".csv"):
                        yield name, member, z.read(member).decode("utf-8")


def _brute_long(data_dir):
    out = []
    for name, member, text in _documents(data_dir):
        source = name if member is None else f"{name}/{member}"
        for row in _parse(text):
            sex = {"1": "female", "2": "male"}.get(row["sex"], row["sex"])
            for k, v in row.items():
                if k in IDS:
                    continue
                out.append((row["ladcode21"], row["ladname21"], row["country"], int(row["age"]), sex,
                            int(k[-4:]), k[:-5], None if v is None else float(v), source))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_release_long_matches_python_parse(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.exists(f"{data_dir}/release_files.parquet"):
        pytest.skip("no release files")
    got = release.release_long(spark.read.parquet(f"{data_dir}/release_files.parquet")).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _brute_long(data_dir)


def test_scans_match_python_parse(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    plain = release.scan_csv(spark, data_dir).collect()
    zipped = release.scan_zipped_csv(spark, data_dir).collect()
    docs = list(_documents(data_dir))
    assert len(plain) == sum(len(list(_parse(t))) for _, m, t in docs if m is None)
    assert len(zipped) == sum(len(list(_parse(t))) for _, m, t in docs if m is not None)
    assert {r["member_name"] for r in zipped} == {m for _, m, _ in docs if m is not None}


def _dense_ipf(seed, out_t, in_t, tol, cap):
    x = seed.copy()
    for sweep in range(1, cap + 1):
        prev = x.copy()
        rs = x.sum(axis=1)
        x *= np.where((rs > 0) & (out_t > 0), out_t / np.where(rs > 0, rs, 1), 0)[:, None]
        cs = x.sum(axis=0)
        x *= np.where((cs > 0) & (in_t > 0), in_t / np.where(cs > 0, cs, 1), 0)[None, :]
        if np.abs(x - prev).max() < tol:
            return x, sweep
    return x, cap


def _plain_fit(seed, sent, received, counts=False, fill=0.0, grid=((), ()), cap=150_000):
    """Fit one stratum as a full table.  ``seed`` is indexed by origin and
    destination, the margins by zone; ``fill`` is for unlisted ``grid`` cells."""
    origins = sorted({*sent.index, *seed.index.get_level_values(0)})
    destinations = sorted({*received.index, *seed.index.get_level_values(1)})
    table = np.outer(np.isin(origins, grid[0]), np.isin(destinations, grid[1])) * fill
    table[np.searchsorted(origins, seed.index.get_level_values(0)),
          np.searchsorted(destinations, seed.index.get_level_values(1))] = seed
    out_m, in_m = (m.reindex(zones, fill_value=0.0).to_numpy(float) for m, zones in ((sent, origins), (received, destinations)))
    share = lambda m: m if counts else m / max(m.sum(), 1e-300)
    table, sweeps = _dense_ipf(table, share(out_m), share(in_m), 1e-10, cap)
    if not counts and table.sum() > 0:
        table *= out_m.sum() / table.sum()
    return pd.DataFrame(table, origins, destinations), sweeps


def _same_flows(table, flows):
    """Whether ``flows`` (origin, destination, value) are the cells of ``table``."""
    got = np.zeros(table.shape)
    got[table.index.get_indexer(flows.origin), table.columns.get_indexer(flows.destination)] = flows.value
    return np.allclose(got, table, rtol=1e-7, atol=1e-8)


def test_flagship_fit_matches_plain_ipf(spark, data_root):
    """ipf_proportions on sf0.01 against a plain NumPy fit of the same seed
    and margins, both taken from reference SQL run by DuckDB."""
    data_dir = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in ("od_history", "components"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    aligned = con.execute(oracle_queries()["align_inputs"]).df()
    fitted = dict(list(model.ipf_proportions(spark, data_dir).toPandas().groupby(["age", "sex"])))
    diagnostics = {(r.age, r.sex): r for r in model.ipf_fit_diagnostics(spark, data_dir).toPandas().itertuples()}
    strata = dict(list(aligned.groupby(["age", "sex"])))
    assert strata.keys() == diagnostics.keys() and len(strata) > 100
    for key, part in strata.items():
        of = lambda kind, *zone: part[part.kind == kind].set_index([*zone]).value
        sent = of("out", "origin")
        table, sweeps = _plain_fit(of("cell", "origin", "destination"), sent, of("in", "destination"))
        d = diagnostics[key]
        assert d.sweeps == sweeps and d.converged == (sweeps < 150_000)
        assert d.cells == (table > 0).sum().sum()
        assert d.max_out_error == pytest.approx((table.sum(axis=1) - sent).abs().max(), abs=1e-6)
        assert _same_flows(table, fitted[key])


def test_filled_fit_matches_plain_ipf(spark, data_root):
    """Fitted counts of the smoothed profile for every stratum of sf0.1."""
    data_dir = f"{data_root}/sf0.1"
    frames = [q(spark, data_dir).toPandas() for q in (model.build_seed_mean, model.balance_margins, model.ipf_counts)]
    seeds, margins, fitted = (dict(list(f.groupby(["age", "sex"]))) for f in frames)
    history = pd.read_parquet(f"{data_dir}/od_history.parquet", columns=["origin", "destination", "year"])
    history = history[history.year.between(2018, 2020)]
    grid = [history[side].unique() for side in ("origin", "destination")]
    assert margins.keys() == fitted.keys()
    for key, part in margins.items():
        sent, received = (part[part.direction == d].set_index("zone").value for d in ("out", "in"))
        seed = seeds[key].set_index(["origin", "destination"]).value
        table, _ = _plain_fit(seed, sent, received, True, 0.01, grid, 40_000)
        assert _same_flows(table, fitted[key])


def test_backtest_matches_plain_scores(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    history = pd.read_parquet(f"{data_dir}/od_history.parquet").drop_duplicates()
    cell, strata = ["origin", "destination"], ["age", "sex"]
    past = history[history.year.between(2013, 2021)].groupby([*strata, *cell]).value.sum()
    seen = history[history.year == 2022].dropna().groupby([*strata, *cell]).value.sum()
    margins = model.model_margins(*model._inputs(spark, data_dir), model.P.for_year(2022)).toPandas()
    margins = dict(list(margins.groupby(strata)))
    report = model.backtest_sparse_fit(spark, data_dir).toPandas()
    assert set(zip(report.age, report.sex)) >= margins.keys()
    for r in report.itertuples():
        key, observed = (r.age, r.sex), seen.get((r.age, r.sex), seen.iloc[:0].droplevel(strata))
        part = margins[key]
        sent, received = (part[part.direction == d].set_index("zone").value for d in ("out", "in"))
        seed = past[key]
        fitted = _plain_fit(seed[seed > 0], sent, received)[0].stack()
        both = pd.DataFrame({"f": fitted[fitted > 0], "o": observed}).fillna(0.0)
        assert (r.cells_observed, r.cells_fitted, r.cells_both) == (
            (both.o > 0).sum(), (both.f > 0).sum(), (both.min(axis=1) > 0).sum())
        assert (r.observed_total, r.fitted_total, r.total_abs_error) == pytest.approx(
            (both.o.sum(), both.f.sum(), (both.f - both.o).abs().sum()), abs=1e-6)


def test_prepared_releases_match_python_parse(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    staged = release.prepare_release_components(spark, data_dir).toPandas()
    expected = pd.DataFrame(_brute_long(data_dir))
    assert len(staged) == len(expected)
    assert sorted(staged.groupby("year").value.agg(["size", "count", "sum"]).round(3).itertuples()) == sorted(
        expected.groupby(5)[7].agg(["size", "count", "sum"]).round(3).itertuples())


def test_exact_search_meets_the_external_net(spark, data_root):
    """The exact job publishes flows of every stratum that has any, also where
    the plain search fails."""
    data_dir = f"{data_root}/sf0.001"
    flows = model.model_flows_sparse_exact(spark, data_dir).toPandas()
    margins = model.model_margins(*model._inputs(spark, data_dir), replace(model.P, exact_gross=True)).toPandas()
    assert (margins.value >= 0).all() and np.allclose(flows.value * 5, (flows.value * 5).round())
    sent = margins[margins.direction == "out"].groupby(["age", "sex"]).value.sum()
    published = flows.groupby(["age", "sex"]).value.sum()
    # A stratum whose seed can't reach its margins publishes nothing.
    assert len(published) > 100 and np.allclose(published, sent[published.index])


def test_flagship_laws(spark, data_root):
    """Published flows against the unrounded fit: a subset of its cells,
    multiples of 0.2 within 0.2 of it, and stratum totals as the rounding
    rule states."""
    data_dir = f"{data_root}/sf0.01"
    published = model.model_flows_sparse(spark, data_dir).toPandas()
    unrounded = model.ipf_proportions(spark, data_dir).toPandas()
    key = ["origin", "destination", "age", "sex"]
    merged = published.merge(unrounded, on=key, how="left", suffixes=("", "_fit"))
    assert merged.value_fit.notna().all()
    assert (published.year == 2023).all()
    steps = merged.value * 5
    assert np.allclose(steps, steps.round(), atol=1e-9)
    assert ((merged.value - merged.value_fit).abs() <= 0.2 + 1e-9).all()
    for (age, sex), part in unrounded.groupby(["age", "sex"]):
        scaled = part.value.to_numpy() * 5
        near = np.abs(scaled - np.round(scaled)) <= 1e-6
        scaled = np.where(near, np.round(scaled), scaled)
        floors = np.floor(scaled)
        remainder = float((scaled - floors).sum())
        expected = (floors.sum() + round(remainder)) / 5
        got = published[(published.age == age) & (published.sex == sex)].value.sum()
        assert got == pytest.approx(expected, abs=1e-6)


def test_rounding_impact_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = {(r.age, r.sex): r for r in model.rounding_impact(spark, data_dir).toPandas().itertuples()}
    unrounded = model.ipf_proportions(spark, data_dir).toPandas()
    published = model.model_flows_sparse(spark, data_dir).toPandas()
    for (age, sex), before in unrounded.groupby(["age", "sex"]):
        after = published[(published.age == age) & (published.sex == sex)]
        r = report[(age, sex)]
        assert r.rows_before == (before.value > 0).sum() and r.rows_after == len(after)
        assert r.total_before == pytest.approx(before.value.sum()) and r.total_after == pytest.approx(after.value.sum())
        change = 0.0
        for side in ("origin", "destination"):
            a = before.groupby(side).value.sum()
            b = after.groupby(side).value.sum().reindex(a.index, fill_value=0.0)
            change = max(change, float((a - b).abs().max()))
        assert r.max_zone_change == pytest.approx(change, abs=1e-9)


def test_rolling_years_match_single_runs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    rolling = model.model_flows_rolling_years(spark, data_dir).toPandas()
    assert set(rolling.year) == {2021, 2022, 2023}
    key = ["origin", "destination", "age", "sex"]
    for year, flows in rolling.groupby("year"):
        single = run_model(spark, *model._inputs(spark, data_dir), model.FLAGSHIP.for_year(year),
                           str(tmp_path / str(year))).toPandas()
        both = flows.merge(single, on=key, how="outer", suffixes=("", "_single"))
        assert np.allclose(both.value, both.value_single, atol=1e-9)


def test_published_margin_drift_matches_pandas(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    report = model.published_margin_drift(spark, data_dir).toPandas()
    margins = model.build_margins(spark, data_dir).toPandas()
    unrounded = model.ipf_proportions(spark, data_dir).toPandas()
    published = model.model_flows_sparse(spark, data_dir).toPandas()
    age, sex = 30, "female"
    part = report[(report.age == age) & (report.sex == sex)].set_index(["zone", "direction"])
    m = margins[(margins.age == age) & (margins.sex == sex)]
    t_out = m[m.direction == "out"].value.sum()
    t_in = m[m.direction == "in"].value.sum()
    for r in m.itertuples():
        target = r.value * t_out / t_in if r.direction == "in" else r.value
        assert part.loc[(r.zone, r.direction), "target"] == pytest.approx(target)
    for frame, column in ((unrounded, "fitted"), (published, "published")):
        f = frame[(frame.age == age) & (frame.sex == sex)]
        for side, direction in (("origin", "out"), ("destination", "in")):
            for zone, total in f.groupby(side).value.sum().items():
                assert part.loc[(zone, direction), column] == pytest.approx(total)
    assert np.allclose(part.fit_error, part.fitted - part.target)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scan_csv_rows_match_python_parse(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted((tuple(r) for r in release.scan_csv(spark, data_dir).collect()), key=repr)
    expected = []
    for name, member, text in _documents(data_dir):
        if member is not None:
            continue
        for row in _parse(text):
            values = []
            for col in release.CSV_COLUMNS:
                v = row.get(col)
                if v is None or col in ("ladcode21", "ladname21", "country"):
                    values.append(v)
                elif col in ("sex", "age"):
                    values.append(int(v))
                else:
                    values.append(float(v))
            expected.append((name, *values))
    assert got == sorted(expected, key=repr)


def test_scan_zipped_rows_match_python_parse(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    got = sorted((tuple(r) for r in release.scan_zipped_csv(spark, data_dir).collect()), key=repr)
    expected = []
    for name, member, text in _documents(data_dir):
        if member is None:
            continue
        for row in _parse(text):
            values = []
            for col in release.ZIP_COLUMNS:
                v = row.get(col)
                if v is None or col in ("ladcode21", "ladname21", "country"):
                    values.append(v)
                elif col in ("sex", "age"):
                    values.append(int(v))
                else:
                    values.append(float(v))
            expected.append((name, member, *values))
    assert got == sorted(expected, key=repr)
