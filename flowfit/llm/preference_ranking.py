"""Quality scores learned from preference pairs.

A Bradley-Terry model gives each document a strength, a weighted sum of
simple measures of its text, such that of two labelled documents the better
one tends to have the larger strength: logistic loss on the difference of
their measures.  The weights are fitted on a sample.  The acceptance threshold
is the strength below which, of all labelled documents, a share equal to that
of the bad ones falls.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import labelled_sample, saved

ACCEPT = 0.7
RANKS = 1_000_000
SENTENCE_MARKS = frozenset(".,;:?!\"')]»")


def text_measures(text: str | None) -> list[float]:
    """Measures of a whole text: length, shape of its words, repetition,
    stray symbols and capitals; shares are also given on a scale that keeps
    small ones apart from none."""
    words = (text or "").split()
    n = max(1, len(words))
    letters = max(1, sum(map(len, words)))
    endings = [w[-1] for w in words]
    shares = [
        sum(map(str.isupper, words)) / n,
        sum(not (c.isalnum() or c in SENTENCE_MARKS) for c in endings) / n,
        sum(w[-2:] in ("!!", "??", "..") for w in words) / n,
        sum(not any(map(str.isalnum, w)) for w in words if len(w) < 4) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(str.isdigit, words)) / n,
        sum(c in SENTENCE_MARKS for c in endings) / n,
    ]
    return [np.log1p(len(words)), np.log(letters / n), np.log(len(set(words)) + 1) - np.log(n + 1),
            *shares, *(np.log1p(100 * s) for s in shares)]


def fit_strength(measures: np.ndarray, good: np.ndarray, pairs: int = 50_000, rounds: int = 300,
                 ridge: float = 1e-3) -> Callable[[np.ndarray], np.ndarray] | None:
    """Fit the pairwise model; return a function from measures to strengths.
    Without examples of both kinds nothing can be ranked, and it is None."""
    better, worse = np.flatnonzero(good == 1), np.flatnonzero(good == 0)
    if not len(better) or not len(worse):
        return None
    mean, scale = measures.mean(0), measures.std(0) + 1e-9
    z = (measures - mean) / scale
    rng = np.random.default_rng(0)
    ahead = z[rng.choice(better, pairs)] - z[rng.choice(worse, pairs)]
    weights, step = np.zeros(z.shape[1]), 4 / (np.linalg.norm(ahead, 2) ** 2 / pairs)
    previous = weights
    for k in range(rounds):
        probe = weights + k / (k + 3) * (weights - previous)
        slope = -(ahead.T @ (1 / (1 + np.exp(np.clip(ahead @ probe, -50, 50))))) / pairs + ridge * probe
        previous, weights = weights, probe - step * slope
    return lambda m: (m - mean) / scale @ weights


def _threshold(strengths: DataFrame, labels: DataFrame) -> float:
    """The strength midway between the labelled documents that fall below the
    share of bad ones and the next one.  ``strengths`` has doc_id, strength."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    known = saved(strengths.join(known, "doc_id").select("strength", "quality"))
    bad = known.agg(F.avg((F.col("quality") == 0).cast("double"))).first()[0]
    below = known.agg(F.percentile_approx("strength", F.lit(bad), F.lit(RANKS))).first()[0]
    above = known.where(F.col("strength") > below).agg(F.min("strength")).first()[0]
    return below if above is None else (below + above) / 2


def quality_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 if accepted) for every row.

    ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad) are the examples to
    learn from; the weights are fitted on at most ``max_training_rows`` of
    them, the threshold rests on all.  Only texts are measured.  Null and empty
    texts are scored as texts without words.  Without good and bad examples
    nothing can be ranked, and every score is ``ACCEPT``.
    """
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([text_measures(t) for t in texts])

    examples = (labelled_sample(docs, labels, "quality", max_training_rows)
                .select(F.pandas_udf(measure, "array<double>")("text").alias("m"), "label").toPandas())
    width = len(text_measures(""))
    strength = fit_strength(np.array(examples["m"].tolist(), float).reshape(-1, width), examples["label"].to_numpy())
    if strength is None:
        return docs.select("doc_id", F.lit(ACCEPT).alias("score"), F.lit(1).alias("predicted"))

    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series(strength(np.array([text_measures(t) for t in texts], float).reshape(-1, width)))

    ranked = saved(docs.select("doc_id", F.pandas_udf(apply, "double")("text").alias("strength")))
    ahead = F.col("strength") - F.lit(_threshold(ranked, labels)) + F.lit(float(np.log(ACCEPT / (1 - ACCEPT))))
    scored = ranked.select("doc_id", (1 / (1 + F.exp(-ahead))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
