"""Finding the years in which a zone's series jumps to another level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Cut a series into runs (start, end) at the lowest cost: the squared
    deviations from each run's mean, and for each break 2 v ln(n), where v is
    half the mean squared change between neighbours.

    Dynamic programming over the end of the last run; a start that costs more
    even without a break can't become the best again and is dropped.  Equal
    costs, up to rounding errors, go to fewer breaks and then to earlier ones.
    """
    n = len(values)
    penalty = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    near = 1e-12 * (np.sum((values - values.mean()) ** 2) + penalty) + 1e-28 * np.sum(values ** 2)
    spread = lambda i, j: float(np.sum((values[i:j] - values[i:j].mean()) ** 2))
    best = {0: (-penalty, 0, ())}  # cost, breaks and their places up to each end
    starts = [0]
    for end in range(1, n + 1):
        found = None
        reached = {i: best[i][0] + spread(i, end) for i in starts}
        for i, cost in reached.items():
            cut = (i,) if i else ()
            option = (cost + penalty, best[i][1] + len(cut), best[i][2] + cut)
            if found is None or option[0] < found[0] - near or (option[0] <= found[0] + near and option[1:] < found[1:]):
                found = option
        best[end] = found
        starts = [i for i in starts if reached[i] <= found[0] + near] + [end]
    cuts = [0, *best[n][2], n]
    return list(zip(cuts, cuts[1:]))


def series_breaks(components: DataFrame, names: Sequence[str]) -> DataFrame:
    """``zone``, ``component``, ``first_year``, ``last_year`` and
    ``mean_share`` of every level run of each zone's series.

    A series holds a zone's share of the year's total over all zones, for
    every year with values.  Repeated rows count once, null and NaN values
    not, and years whose total is 0 are left out.
    """
    rows = components.where(F.col("component").isin(*names) & F.col("value").isNotNull() & ~F.isnan("value")).distinct()
    zones = rows.groupBy("zone", "component", "year").agg(F.sum("value").alias("value"))
    totals = zones.groupBy("component", "year").agg(F.sum("value").alias("total")).where("total != 0")
    shares = zones.join(totals, ["component", "year"]).select("zone", "component", "year", (F.col("value") / F.col("total")).alias("share"))

    def runs(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("year")
        years, share = pdf["year"].to_numpy(), pdf["share"].to_numpy()
        return pd.DataFrame([(*key, years[i], years[j - 1], share[i:j].mean()) for i, j in level_runs(share)],
                            columns=["zone", "component", "first_year", "last_year", "mean_share"])

    return shares.groupBy("zone", "component").applyInPandas(
        runs, "zone string, component string, first_year int, last_year int, mean_share double")
