"""Population projection, boundary changes, merged releases and trade flows
against plain Python versions on small made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from flowfit.plans import trade

YEARS = (2019, 2020, 2021)
MEASURES = ("population", "births", "deaths", "international_in", "international_out")


def _wide_rows():
    """Two zones; null cells, an empty group, and one whose rates exceed 1."""
    rng, rows = random.Random(5), {}
    for zone in "AB":
        for sex in (1, 2):
            for age in range(91):
                cell = {f"{m}_{y}": float(rng.randint(50, 90) if m == "population" else rng.randint(0, 5))
                        for m in MEASURES for y in YEARS}
                cell |= {f"births_{y}": float(rng.randint(40, 60)) if age == 0 else 0.0 for y in YEARS}
                rows[zone, age, sex] = cell
    rows["A", 7, 1]["population_2021"] = None
    rows["A", 8, 1].update({f"deaths_{y}": None for y in YEARS})
    rows["B", 9, 2].update({f"population_{y}": 0.0 for y in YEARS})
    rows["B", 90, 1].update({f"deaths_{y}": 400.0 for y in YEARS})
    return rows


def _moves():
    flows = [("A", "B", 7, "female", 2019, 9.0), ("A", "B", 7, "female", 2020, 6.0), ("B", "A", 90, "male", 2021, 3.0),
             ("B", "A", 90, "female", 2021, 60.0), ("A", "X", 20, "male", 2021, 12.0), ("X", "A", 20, "male", 2021, 15.0),
             ("X", "X", 20, "male", 2021, 99.0), ("A", "A", 7, "female", 2020, 50.0), ("A", "B", 7, "female", 2018, 70.0),
             ("A", "B", 8, "female", 2020, None), ("B", "A", 9, "male", 2020, 3.0)]
    return flows + flows[:2]


def _projected(wide, flows, last_year):
    label = {1: "female", 2: "male"}
    mean, people = defaultdict(dict), {}
    for (z, a, s), cell in wide.items():
        for m in MEASURES:
            seen = [cell[f"{m}_{y}"] for y in YEARS if cell[f"{m}_{y}"] is not None]
            mean[z, a, label[s]][m] = sum(seen) / len(seen) if seen else 0.0
        start = cell["population_2021"]
        people[z, a, label[s]] = mean[z, a, label[s]]["population"] if start is None else start
    moves = defaultdict(float)
    for o, d, a, s, y, v in set(flows):
        if y in YEARS and o != d and v is not None:
            moves[o, d, a, s] += v / 3
    out = {(*k, 2021): v for k, v in people.items()}
    for year in range(2022, last_year + 1):
        after = defaultdict(float)
        for (z, a, s), n in people.items():
            m = mean[z, a, s]
            rates = {None: m["deaths"] + m["international_out"]}
            rates |= {d: v for (o, d, *k), v in moves.items() if (o, *k) == (z, a, s)}
            rates = {d: v / m["population"] if m["population"] else 0.0 for d, v in rates.items()}
            scale = max(1.0, sum(rates.values()))
            up = min(a + 1, 90)
            after[z, up, s] += n * (1 - sum(rates.values()) / scale) + m["international_in"]
            after[z, up, s] += sum(v for (o, d, *k), v in moves.items() if o == "X" and (d, *k) == (z, a, s))
            for d, r in rates.items():
                if d in ("A", "B"):
                    after[d, up, s] += n * r / scale
        for z in "AB":
            size = sum(v for k, v in people.items() if k[0] == z)
            usual = sum(v["population"] for k, v in mean.items() if k[0] == z)
            for s in ("female", "male"):
                after[z, 0, s] = sum(v["births"] for k, v in mean.items() if k[0] == z and k[2] == s) * size / usual
        people = after
        out |= {(*k, year): v for k, v in people.items()}
    return out


def test_trade_flows_meet_the_totals(spark, small_dir):
    import duckdb

    con = duckdb.connect()
    for name in ("lineitem", "orders", "customer", "supplier", "nation"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small_dir}/{name}.parquet'")
    rows = con.execute("""
        SELECT s.n_name, c.n_name, c_mktsegment, year(o_orderdate) AS y, sum(l_quantity)
        FROM (SELECT DISTINCT * FROM lineitem) JOIN orders ON l_orderkey = o_orderkey
        JOIN supplier ON l_suppkey = s_suppkey JOIN customer ON o_custkey = c_custkey
        JOIN nation s ON s_nationkey = s.n_nationkey JOIN nation c ON c_nationkey = c.n_nationkey
        WHERE l_quantity >= 0 AND NOT isnan(l_quantity) AND c_mktsegment IS NOT NULL AND y BETWEEN 1995 AND 2000
        GROUP BY ALL""").fetchall()
    traded = trade.trade_history(spark, small_dir, 1995, 2000)
    assert {tuple(r)[:4]: r.quantity for r in traded.collect()} == pytest.approx({r[:4]: r[4] for r in rows})
    past, total = {r[:3] for r in rows if r[3] < 2000 and r[4] > 0}, defaultdict(float)
    for *_, segment, year, quantity in rows:
        total[segment] += quantity * (year == 2000)
    got, fitted = trade.model_trade_flows(spark, small_dir).collect(), defaultdict(float)
    for r in got:
        assert (r.supplier_nation, r.customer_nation, r.market_segment) in past and r.quantity > 0
        fitted[r.market_segment] += r.quantity
    assert fitted == pytest.approx(total)
