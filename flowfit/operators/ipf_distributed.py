"""Iterative proportional fitting of strata too large for one task.

The fitted table is x_ij = a_i s_ij b_j, so only the factors a and b change
between sweeps.  The seed cells are dealt into blocks by origin, which stay
with the executors as NumPy arrays.  A block finds the factors of its origins
alone; sums per destination are added up across blocks, in one shuffle of a
number per block and destination, and another returns the factors.  Many
sweeps make one Spark job.  Strata stop independently: one whose cells stopped
moving keeps its factors.

This is the strategy for a few huge strata; many small strata are fitted one
per task (``flowfit.operators.ipf``).  Unlisted cells must be zero here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.operators import ipf_blocks
from flowfit.session import work_dir

cloudpickle.register_pickle_by_value(ipf_blocks)

SWEEPS_AT_ONCE = 10
CELLS_PER_BLOCK = 1_000_000


def _stratum_error(keys, text):
    return F.concat(F.lit("stratum "), F.to_json(F.struct(*[F.col(k) for k in keys])), F.lit(text))


def _dealt(cells: DataFrame, zones: DataFrame, keys: list[str], blocks: int) -> DataFrame:
    """A row for each block of cells."""
    side = lambda name, zone, **columns: zones.where(F.col("side") == name).select(
        *keys, F.col("zone").alias(zone), *[F.col(c).alias(n) for n, c in columns.items()])
    block = lambda code: F.pmod(F.xxhash64(code), F.lit(blocks)).cast("int")
    return (cells.join(side("out", "origin", o="code", out_target="t", stratum="stratum"), [*keys, "origin"])
            .join(side("in", "destination", d="code", in_target="t"), [*keys, "destination"])
            .select(block("o").alias("block"), block("d").alias("to_block"), "o", "d", "s", "stratum", "out_target", "in_target")
            .groupBy("block").applyInArrow(ipf_blocks.pack, "block int, cells binary"))


def fit_distributed(aligned: DataFrame, mode: str, tol: float, max_iter: int,
                    strata: Sequence[str], fold_above: float = 1e60) -> DataFrame:
    """Fit every stratum of an aligned table with join-and-aggregate sweeps;
    returns the same rows as ``flowfit.operators.ipf.fit_strata``.

    Margins that can't be met push the factors apart without end; every ten
    sweeps, factors above ``fold_above`` are folded into the cells.
    """
    keys = list(strata)
    spark = aligned.sparkSession
    work_dir(spark)
    bad = F.col("value").isNull() | F.isnan("value") | (F.col("value") < 0)
    checked = aligned.withColumn(
        "value", F.when(bad, F.raise_error(_stratum_error(keys, ": negative or null input")).cast("double"))
        .otherwise(F.col("value")))
    cells = (checked.where((F.col("kind") == "cell") & (F.col("value") > 0))
             .select(*keys, "origin", "destination", F.col("value").alias("s"))
             .checkpoint(eager=True))
    margins = checked.where(F.col("kind") != "cell").select(
        *keys, F.col("kind").alias("side"), F.coalesce("origin", "destination").alias("zone"),
        F.col("value").alias("m"))
    totals = margins.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("side") == "out", F.col("m"))), F.lit(0.0)).alias("t_out"),
        F.coalesce(F.sum(F.when(F.col("side") == "in", F.col("m"))), F.lit(0.0)).alias("t_in"))
    if mode == "counts":
        unequal = F.abs(F.col("t_out") - F.col("t_in")) > F.lit(1e-9) * F.greatest(F.lit(1.0), F.abs("t_out"))
        totals = totals.withColumn("t_out", F.when(unequal, F.raise_error(
            _stratum_error(keys, ": unequal margin totals")).cast("double")).otherwise(F.col("t_out")))
        target = F.col("m")
        scale = F.lit(1.0)
    else:
        side_total = F.when(F.col("side") == "out", F.col("t_out")).otherwise(F.col("t_in"))
        target = F.when(side_total > 0, F.col("m") / side_total).otherwise(F.lit(0.0))
        scale = F.col("t_out")
    totals = totals.withColumn("scale", scale).checkpoint(eager=True)
    # Per-stratum progress lives on the driver: one entry per large stratum.
    large = [tuple(r) for r in totals.select(*keys).collect()]
    types = ", ".join(f"`{k}` {totals.schema[k].dataType.simpleString()}" for k in keys)
    numbered = spark.createDataFrame([(*k, n) for n, k in enumerate(large)], f"{types}, stratum int")
    zones = (margins.join(totals, keys).join(F.broadcast(numbered), keys)
             .select(*keys, "side", "zone", target.alias("t"), "stratum", F.monotonically_increasing_id().alias("code"))
             .checkpoint(eager=True))

    size = cells.count()
    blocks = max(2, min(spark.sparkContext.defaultParallelism, size // 20_000), size // CELLS_PER_BLOCK)
    x, stopped, sweep = _swept(_dealt(cells, zones, keys, blocks).rdd, blocks, len(large), tol, max_iter, fold_above)
    name = lambda side, zone, code: zones.where(F.col("side") == side).select(*keys, F.col("zone").alias(zone), F.col("code").alias(code))
    x = (spark.createDataFrame(x, "cells binary").mapInArrow(ipf_blocks.unpack, "o long, d long, x double")
         .join(name("out", "origin", "o"), "o").join(name("in", "destination", "d").drop(*keys), "d")
         .select(*keys, "origin", "destination", "x"))
    state = spark.createDataFrame([(*k, int(at) or sweep, bool(at)) for k, at in zip(large, stopped)],
                                  f"{types}, sweeps int, converged boolean")
    return _results(x, zones, totals, state, keys, mode)


def _swept(dealt: RDD, blocks: int, strata: int, tol: float, max_iter: int, fold_above: float) -> tuple[RDD, list[int], int]:
    """The fitted cells of every block, the sweep at which each stratum stopped
    (0: not yet), and the number of sweeps."""
    kind = lambda rdd, name: rdd.filter(lambda item: item[1][0] == name)
    # Spark wouldn't move the items of an RDD that counts as partitioned already; map() makes it forget that.
    to_blocks = lambda rdd: rdd.map(lambda item: item).partitionBy(blocks, ipf_blocks.same_block)
    by_block = lambda rdd, work, *args: rdd.mapPartitions(lambda parts: work(parts, *args), preservesPartitioning=True)
    keep = lambda rdd: rdd.persist(StorageLevel.MEMORY_AND_DISK)

    cells = keep(to_blocks(dealt.map(lambda row: (row[0], ("cells", ipf_blocks.pickle.loads(row[1]))))))
    ends = keep(by_block(to_blocks(cells.flatMap(ipf_blocks.announce)), ipf_blocks.link))
    now, sweep, stopped, held = cells, 0, [0] * strata, [cells, ends]
    while sweep < max_iter and not all(stopped):
        for _ in range(min(SWEEPS_AT_ONCE, max_iter - sweep)):
            half = keep(by_block(now, ipf_blocks.scale_origins, blocks, strata))
            factors = to_blocks(by_block(ends.union(to_blocks(kind(half, "sums"))), ipf_blocks.scale_destinations, tol))
            now, sweep = cells.union(kind(half, "state")).union(factors), sweep + 1
            held.append(half)
        half.checkpoint()  # or every task would carry the history of all sweeps
        reports = kind(half, "state").map(ipf_blocks.progress).collect()
        for old in held[2:-1]:
            old.unpersist()
        held = [*held[:2], half]
        stopped = reports[0][0].tolist() if reports else [1] * strata
        if max((factor for _, factor in reports), default=0) > fold_above:
            folded = keep(by_block(now, ipf_blocks.fold, strata))
            folded.checkpoint()
            folded.count()
            held[0].unpersist()
            held[0], cells, now = folded, kind(folded, "cells"), folded
    fitted = keep(by_block(now, ipf_blocks.fold, strata))
    fitted.checkpoint()
    reports = kind(fitted, "state").map(ipf_blocks.progress).collect()
    for old in [*held, fitted]:
        old.unpersist()
    return (kind(fitted, "cells").map(lambda item: (bytearray(ipf_blocks.pickle.dumps(item[1][1])),)),
            reports[0][0].tolist() if reports else [0] * strata, sweep)


def _results(x, factors, totals, state, keys, mode) -> DataFrame:
    sums = x.groupBy(*keys).agg(F.sum("x").alias("_sum"))
    x = x.join(sums, keys).join(totals.select(*keys, "scale"), keys)
    if mode == "counts":
        value = F.col("x")
    else:
        value = F.when(F.col("_sum") > 0, F.col("x") * F.col("scale") / F.col("_sum")).otherwise(F.lit(0.0))
    fitted = x.select(*keys, "origin", "destination", value.alias("value")).where(F.col("value") > 0)
    fitted = fitted.checkpoint(eager=True)
    targets = factors.join(totals.select(*keys, "scale"), keys).select(
        *keys, "side", "zone", (F.col("t") * F.col("scale")).alias("target"))
    legs = F.array(F.struct(F.lit("out").alias("side"), F.col("origin").alias("zone")),
                   F.struct(F.lit("in").alias("side"), F.col("destination").alias("zone")))
    got = (fitted.select(*keys, "value", F.inline(legs))
           .groupBy(*keys, "side", "zone").agg(F.sum("value").alias("got")))
    errors = (targets.join(got, [*keys, "side", "zone"], "left")
              .select(*keys, "side", F.abs(F.col("target") - F.coalesce("got", F.lit(0.0))).alias("err"))
              .groupBy(*keys).agg(
                  F.coalesce(F.max(F.when(F.col("side") == "out", F.col("err"))), F.lit(0.0)).alias("max_out_error"),
                  F.coalesce(F.max(F.when(F.col("side") == "in", F.col("err"))), F.lit(0.0)).alias("max_in_error")))
    n = fitted.groupBy(*keys).agg(F.count(F.lit(1)).alias("cells"))
    stats = (state.join(errors, keys, "left").join(n, keys, "left")
             .select(*keys, F.lit("stat").alias("kind"), F.lit(None).cast("string").alias("origin"),
                     F.lit(None).cast("string").alias("destination"), F.lit(None).cast("double").alias("value"),
                     F.col("sweeps").cast("int").alias("sweeps"), "converged",
                     F.coalesce("cells", F.lit(0)).cast("long").alias("cells"),
                     F.coalesce("max_out_error", F.lit(0.0)).alias("max_out_error"),
                     F.coalesce("max_in_error", F.lit(0.0)).alias("max_in_error")))
    cell_rows = fitted.select(*keys, F.lit("cell").alias("kind"), "origin", "destination", "value",
                              F.lit(None).cast("int").alias("sweeps"), F.lit(None).cast("boolean").alias("converged"),
                              F.lit(None).cast("long").alias("cells"), F.lit(None).cast("double").alias("max_out_error"),
                              F.lit(None).cast("double").alias("max_in_error"))
    return cell_rows.unionByName(stats)
