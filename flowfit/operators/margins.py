"""Margins of the fit: totals for zones that publish none, and the targets.

A block of *external* zones (zones that appear in past flows but publish no
totals) gets inflow, outflow and net margins inferred from three facts:

1. the block's net flow must cancel the reporting zones' published nets
   (``residual_net``);
2. its typical gross flows are the mean over years of its yearly gross flows
   (``baseline_flows``);
3. each member's part of the block is its pooled share of past flows
   (``member_shares``).

The typical gross flows are moved to the required net by greedy whole-number
steps scored by Poisson likelihood (``fit_gross_to_net``), then split among
the members (``apportion_flows``).  Every step is an aggregate over a table
that has one row per stratum, so nothing here grows with zones squared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.functions.scalars import poisson_loglik
from flowfit.operators.history import STRATA, history_window

IN, OUT, NET = "internal_in", "internal_out", "internal_net"


def residual_net(components: DataFrame, year: int, external: Sequence[str],
                 strata: Sequence[str] = STRATA) -> DataFrame:
    """Net flow the external block must carry: minus the sum of the reporting
    zones' published net internal flows, per stratum, for ``year``.

    It is read from the net component, not recomputed from inflow and outflow.
    """
    rows = (components
            .where((F.col("year") == year) & (F.col("component") == NET)
                   & F.col("value").isNotNull() & ~F.col("zone").isin(list(external)))
            .select("zone", *strata, "value")
            .distinct())
    return (rows.groupBy(*strata)
            .agg((-F.sum("value")).alias("target_net"))
            .select(*strata, F.lit(year).cast("int").alias("year"), "target_net"))


def block_sums(od: DataFrame, first_year: int, last_year: int,
               external: Sequence[str], strata: Sequence[str] = STRATA,
               distinct: bool = True) -> DataFrame:
    """Per stratum and year, each member's inflow and outflow sums.

    Only rows that touch the block are de-duplicated and shuffled: the filter
    on origin or destination is pushed into the scan, and the conditional sums
    are combined map-side, so the shuffle carries a few rows per stratum and
    year.  Columns ``in_<i>`` / ``out_<i>`` follow the order of ``external``;
    a member without rows in a direction has null there.
    """
    members = list(external)
    touching = od.where(F.col("origin").isin(members) | F.col("destination").isin(members))
    rows = history_window(touching, first_year, last_year, non_null="value", distinct=distinct)
    aggs = []
    for i, zone in enumerate(members):
        aggs.append(F.sum(F.when(F.col("destination") == zone, F.col("value"))).alias(f"in_{i}"))
        aggs.append(F.sum(F.when(F.col("origin") == zone, F.col("value"))).alias(f"out_{i}"))
    return rows.groupBy(*strata, "year").agg(*aggs)


def history_strata(od: DataFrame, first_year: int, last_year: int,
                   strata: Sequence[str] = STRATA) -> DataFrame:
    """Strata present among the non-null history rows of the window."""
    return (od.where(F.col("year").between(first_year, last_year) & F.col("value").isNotNull())
            .select(*strata).distinct())


def _total(cols):
    """Sum of columns that is null only when all of them are null."""
    any_present = F.lit(False)
    total = F.lit(0.0)
    for c in cols:
        any_present = any_present | F.col(c).isNotNull()
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return F.when(any_present, total)


def baseline_flows(od: DataFrame, first_year: int, last_year: int,
                   external: Sequence[str], strata: Sequence[str] = STRATA,
                   sums: DataFrame | None = None) -> DataFrame:
    """Typical annual inflow and outflow of the external block.

    The yearly sum over the block, then the mean over the years that have at
    least one row in that direction; a direction with no rows gives 0.  A flow
    between two members counts in both directions.
    """
    n = len(external)
    sums = block_sums(od, first_year, last_year, external, strata) if sums is None else sums
    yearly = sums.select(*strata, "year",
                         _total([f"in_{i}" for i in range(n)]).alias("in_y"),
                         _total([f"out_{i}" for i in range(n)]).alias("out_y"))
    base = yearly.groupBy(*strata).agg(F.avg("in_y").alias("base_in"), F.avg("out_y").alias("base_out"))
    present = history_strata(od, first_year, last_year, strata)
    return (present.join(base, list(strata), "left")
            .select(*strata,
                    F.coalesce("base_in", F.lit(0.0)).alias("base_in"),
                    F.coalesce("base_out", F.lit(0.0)).alias("base_out")))


def member_shares(od: DataFrame, first_year: int, last_year: int,
                  external: Sequence[str], strata: Sequence[str] = STRATA,
                  sums: DataFrame | None = None) -> DataFrame:
    """Each external zone's share of the block's inflow and outflow.

    Shares are pooled sums over the years, not means of yearly shares.  A
    member without rows in a direction has share 0 there; when the whole
    block has no rows (or a zero total) in a direction, members share equally.
    """
    members = list(external)
    n = len(members)
    sums = block_sums(od, first_year, last_year, external, strata) if sums is None else sums
    pooled = sums.groupBy(*strata).agg(
        *[F.sum(f"in_{i}").alias(f"in_{i}") for i in range(n)],
        *[F.sum(f"out_{i}").alias(f"out_{i}") for i in range(n)])
    present = history_strata(od, first_year, last_year, strata)
    pooled = present.join(pooled, list(strata), "left")
    block_in = _total([f"in_{i}" for i in range(n)])
    block_out = _total([f"out_{i}" for i in range(n)])
    equal = F.lit(1.0 / n)

    def share(c, block):
        return (F.when(F.coalesce(block, F.lit(0.0)) == 0, equal)
                .otherwise(F.coalesce(F.col(c), F.lit(0.0)) / block))

    rows = F.array(*[
        F.struct(F.lit(zone).alias("zone"),
                 share(f"in_{i}", block_in).alias("in_share"),
                 share(f"out_{i}", block_out).alias("out_share"))
        for i, zone in enumerate(members)])
    return pooled.select(*strata, F.inline(rows))


def _step_bound(gap, jump_scale: float):
    """Steps after which a gap of ``gap`` is closed: each step removes at
    least 1/jump_scale of it, so ln(gap) / ln(js/(js-1)), plus slack."""
    rate = math.log(jump_scale / (jump_scale - 1.0))
    return (F.ceil(F.log(F.abs(gap).cast("double") + F.lit(1.0)) / F.lit(rate)) + F.lit(3)).cast("int")


def fit_gross_to_net(df: DataFrame, base_in: str = "base_in", base_out: str = "base_out",
                     target_net: str = "target_net", jump_scale: float = 4.0,
                     exact: bool = False, nonnegative: bool = False) -> DataFrame:
    """Move typical gross flows to a required net, for every row of ``df``.

    Per row, with half-even rounding: a = |base_in|, b = |base_out|,
    in = round(a), out = round(b), t = round(target_net).  At most
    max(0, |t - round(a - b)| - 1) steps are taken (``exact=True`` lifts that
    budget so the net is always met).  While steps remain and
    g = t - (in - out) is not 0, s = sign(g) * ceil(|g| / jump_scale); the
    inflow moves by +s if the Poisson log-likelihood of (in + s, out) at rates
    (a, b) beats that of (in, out - s) by more than 1e-9, else the outflow
    moves by -s.  With a zero base both moves can be impossible and the
    outflow may then go negative; with ``nonnegative=True`` a step that would
    do that raises the inflow instead.  ``exact=True`` does the same and takes
    as many steps as the net needs.

    The loop is a fold over a short array in the JVM (``aggregate``): the gap
    shrinks by a quarter per step, so ~80 steps close any gap below 1e10.
    Adds ``inflow``, ``outflow`` and ``net_gap`` (= t - (inflow - outflow)).
    """
    if jump_scale <= 1:
        raise ValueError("jump_scale must exceed 1")
    a = F.abs(F.col(base_in).cast("double"))
    b = F.abs(F.col(base_out).cast("double"))
    t = F.bround(F.col(target_net).cast("double"), 0).cast("long")
    in0 = F.bround(a, 0).cast("long")
    out0 = F.bround(b, 0).cast("long")
    gap0 = t - (in0 - out0)
    if exact:
        budget = (F.abs(gap0) + F.lit(1)).cast("long")
    else:
        budget = F.greatest(F.abs(t - F.bround(a - b, 0).cast("long")) - F.lit(1), F.lit(0)).cast("long")
    length = F.greatest(F.least(budget, _step_bound(gap0, jump_scale).cast("long")), F.lit(1)).cast("int")
    start = F.struct(in0.alias("i"), out0.alias("o"), budget.alias("left"))

    def step(acc, _x):
        i, o, left = acc["i"], acc["o"], acc["left"]
        g = t - (i - o)
        active = (left > 0) & (g != 0)
        s = (F.signum(g.cast("double")) * F.ceil(F.abs(g).cast("double") / F.lit(float(jump_scale)))).cast("long")
        p_in = poisson_loglik(i + s, a) + poisson_loglik(o, b)
        p_out = poisson_loglik(i, a) + poisson_loglik(o - s, b)
        take_in = p_in > p_out + F.lit(1e-9)
        if exact or nonnegative:
            take_in = take_in | ((o - s) < 0)
        return F.struct(
            F.when(active & take_in, i + s).otherwise(i).alias("i"),
            F.when(active & ~take_in, o - s).otherwise(o).alias("o"),
            F.when(active, left - 1).otherwise(left).alias("left"))

    folded = F.aggregate(F.sequence(F.lit(1), length), start, step)
    return (df.select("*", folded.alias("_fold"))
            .select(*[F.col(c) for c in df.columns],
                    F.col("_fold.i").alias("inflow"), F.col("_fold.o").alias("outflow"),
                    (t - (F.col("_fold.i") - F.col("_fold.o"))).alias("net_gap")))


def gross_inputs(components: DataFrame, od: DataFrame, year: int, first_year: int,
                 last_year: int, external: Sequence[str], strata: Sequence[str] = STRATA,
                 sums: DataFrame | None = None) -> DataFrame:
    """``residual_net`` of ``year`` joined with ``baseline_flows``; strata
    without history get bases of 0."""
    net = residual_net(components, year, external, strata)
    base = baseline_flows(od, first_year, last_year, external, strata, sums)
    return (net.join(base, list(strata), "left")
            .select(*strata, "year",
                    F.coalesce("base_in", F.lit(0.0)).alias("base_in"),
                    F.coalesce("base_out", F.lit(0.0)).alias("base_out"),
                    "target_net"))


def apportion_flows(gross: DataFrame, shares: DataFrame, external: Sequence[str],
                    strata: Sequence[str] = STRATA) -> DataFrame:
    """Split the block's gross flows among its members and derive their nets.

    internal_in = round_half_even(inflow * in_share), likewise outward, and
    internal_net = internal_in - internal_out.  Members are rounded
    separately, so they need not add up to the block.  A stratum with no
    history at all splits equally.  Output is long: one row per zone,
    stratum and component.
    """
    members = F.explode(F.array(*[F.lit(z) for z in external])).alias("zone")
    per_member = gross.select(*strata, "year", "inflow", "outflow", members)
    equal = F.lit(1.0 / len(external))
    joined = (per_member.join(shares, [*strata, "zone"], "left")
              .select("zone", *strata, "year",
                      F.bround(F.col("inflow") * F.coalesce("in_share", equal), 0).alias("i"),
                      F.bround(F.col("outflow") * F.coalesce("out_share", equal), 0).alias("o")))
    comps = F.array(
        F.struct(F.lit(IN).alias("component"), F.col("i").alias("value")),
        F.struct(F.lit(OUT).alias("component"), F.col("o").alias("value")),
        F.struct(F.lit(NET).alias("component"), (F.col("i") - F.col("o")).alias("value")))
    return joined.select("zone", *strata, F.col("year").cast("int").alias("year"), F.inline(comps))


def external_margins(components: DataFrame, od: DataFrame, year: int, first_year: int,
                     last_year: int, external: Sequence[str], jump_scale: float = 4.0,
                     strata: Sequence[str] = STRATA, exact: bool = False,
                     distinct: bool = True, nonnegative: bool = False) -> DataFrame:
    """Inflow, outflow and net margins of the zones in ``external``, which
    publish no totals, inferred from the reporting zones' nets and past flows.
    ``exact`` and ``nonnegative`` select gross-flow searches without negative
    flows (see ``fit_gross_to_net``)."""
    sums = block_sums(od, first_year, last_year, external, strata, distinct)
    inputs = gross_inputs(components, od, year, first_year, last_year, external, strata, sums)
    gross = fit_gross_to_net(inputs, jump_scale=jump_scale, exact=exact, nonnegative=nonnegative)
    shares = member_shares(od, first_year, last_year, external, strata, sums)
    return apportion_flows(gross, shares, external, strata)


def build_margins(components: DataFrame, external: DataFrame, year: int,
                  strata: Sequence[str] = STRATA) -> DataFrame:
    """Target margins: reported inflows and outflows of ``year`` plus the
    modelled external ones, split by direction and truncated toward zero to
    whole numbers (null counts as 0).  One row per direction, zone, stratum."""
    reported = (components
                .where((F.col("year") == year) & F.col("component").isin(IN, OUT))
                .select("zone", *strata, "component", "value").distinct())
    modelled = external.where(F.col("component").isin(IN, OUT)).select("zone", *strata, "component", "value")
    both = reported.unionByName(modelled)
    return both.select(
        F.when(F.col("component") == IN, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
        "zone", *strata,
        F.coalesce(F.col("value").cast("long"), F.lit(0).cast("long")).alias("value"))


def balance_margins(margins: DataFrame, strata: Sequence[str] = STRATA) -> DataFrame:
    """Make each stratum's outflow total equal its inflow total.

    d = (sum of in margins) - (sum of out margins) is added to the out margin
    of the zone with the largest outflow, the lowest zone code on ties, so at
    most one row per stratum changes.  The largest zone is found with an
    aggregate (``min_by`` over (-value, zone)), not a sort of the stratum.
    """
    per_stratum = margins.groupBy(*strata).agg(
        (F.sum(F.when(F.col("direction") == "in", F.col("value")).otherwise(F.lit(0)))
         - F.sum(F.when(F.col("direction") == "out", F.col("value")).otherwise(F.lit(0)))).alias("_d"),
        F.min_by(F.when(F.col("direction") == "out", F.col("zone")),
                 F.when(F.col("direction") == "out",
                        F.struct((-F.col("value")).alias("v"), F.col("zone").alias("z")))).alias("_top"))
    joined = margins.join(per_stratum, list(strata), "left")
    hit = (F.col("direction") == "out") & (F.col("zone") == F.col("_top"))
    return joined.select("direction", "zone", *strata,
                         F.when(hit, F.col("value") + F.col("_d")).otherwise(F.col("value")).alias("value"))
