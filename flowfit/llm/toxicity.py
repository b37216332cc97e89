"""Toxicity scores: boosted trees over dense text measures, calibrated.

The abusive vocabulary is learned from the labelled examples, as whole words
and as word beginnings (which also catch inflected forms).  A text is then
described by how densely and how close to second-person words that vocabulary
occurs, and by its capitals, punctuation and disguised spellings.
Gradient-boosted trees turn the measures into a raw probability, and isotonic
regression on examples that neither has seen makes it a calibrated one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import labelled_sample, saved

SECOND_PERSON = frozenset("you your yours yourself u ur tu te toi vous votre vos ton ta tes du dich dir dein deine "
                          "ihr euch euer usted ustedes vosotros ti tus".split())
DISGUISES = str.maketrans("013457@$!", "oieastasi")
WORD = re.compile(r"[^\W_]+(?:[@$!*.'-][^\W_]+)*")
STEM_LENGTHS = (4, 5, 6)
NEAR = 5


def _keys(word: str) -> list[str]:
    """A word and its beginnings, as vocabulary entries."""
    return [word, *(word[:n] + "-" for n in STEM_LENGTHS if len(word) > n)]


def _plain(word: str) -> str:
    """A word without disguise: look-alike signs as letters, others dropped."""
    return re.sub(r"[^\w]|_", "", word.translate(DISGUISES)) if not word.isalpha() else word


def learn_vocabulary(examples: DataFrame, size: int = 5_000, min_docs: int = 5, odds: float = 8.0) -> dict[str, float]:
    """Entries at least ``odds`` times as frequent in toxic as in other
    examples (``text``, ``label``), with their log odds; at most ``size``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for pdf in batches:
            for text, label in zip(pdf["text"], pdf["label"]):
                words = set(WORD.findall(text.lower()))
                seen[int(label == 1)].update({k for w in words for k in _keys(_plain(w))})
        keys = list(seen[0] | seen[1])
        yield pd.DataFrame({"key": keys, "other": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    totals = examples.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") != 1)).first()
    rate = lambda c, n: (F.col(c) + F.lit(0.5)) / F.lit(n + 1.0)
    found = (examples.select("text", "label").mapInPandas(count, "key string, other long, toxic long")
             .groupBy("key").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .where(F.col("toxic") >= min_docs)
             .withColumn("log_odds", F.log(rate("toxic", totals[0]) / rate("other", totals[1])))
             .where(F.col("log_odds") >= float(np.log(odds)))
             .orderBy(F.desc(F.col("log_odds") * F.sqrt("toxic")), "key").limit(size))
    return {r["key"]: r["log_odds"] for r in found.collect()}


def evidence(vocabulary: dict[str, float]) -> Callable[[str], tuple[float, float, bool] | None]:
    """Look-up of a word: log odds of the word and of its beginning, and
    whether it was disguised; None if it speaks for nothing."""
    @lru_cache(maxsize=200_000)
    def look_up(word: str) -> tuple[float, float, bool] | None:
        plain = _plain(word)
        whole, *stems = (vocabulary.get(k, 0.0) for k in _keys(plain))
        return (whole, max(stems, default=0.0), plain != word) if whole or any(stems) else None

    return look_up


def text_measures(text: str | None, look_up: Callable[[str], tuple[float, float, bool] | None]) -> list[float]:
    """Dense measures of a whole text."""
    text = text or ""
    words = WORD.findall(text.lower())
    n = max(1, len(words))
    known = {w: found for w in set(words) if (found := look_up(w))}
    hits = [at for at, w in enumerate(words) if w in known] if known else []
    whole = [known[words[at]][0] for at in hits if known[words[at]][0]]
    stems = [known[words[at]][1] for at in hits if known[words[at]][1]]
    disguised = sum(known[words[at]][2] for at in hits)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, at - NEAR):at + NEAR + 1]) for at in hits)
    signs = sum(map(text.count, "!?*#$%&@"))
    return [np.log1p(1000 * len(whole) / n), np.log1p(1000 * len(stems) / n), np.log1p(sum(whole)),
            np.log1p(sum(stems)), max(whole, default=0.0), max(stems, default=0.0), np.log1p(1000 * near / n),
            np.log1p(1000 * disguised / n), sum(map(str.isupper, text.split())) / n,
            signs / max(1, len(text)), np.log1p(n)]


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, trees: int = 12,
                    depth: int = 3) -> DataFrame:
    """``doc_id``, ``score`` (probability of label 1) and ``predicted`` (1
    from 0.5 on) for every row.

    ``labels`` (``doc_id``, ``toxic``) are the examples to learn from; at most
    ``max_training_rows`` are used, a quarter of them for calibration.  Only
    texts are measured; null and empty ones count as texts without words.
    Without examples of both kinds nothing can be told apart, and every score
    is the share of toxic examples (0 without any).
    """
    examples = saved(labelled_sample(docs, labels, "toxic", max_training_rows))
    kinds = [r[0] for r in examples.select("label").distinct().collect()]
    if len(kinds) < 2:
        share = float(bool(kinds) and kinds[0] == 1)
        return docs.select("doc_id", F.lit(share).alias("score"), F.lit(int(share)).alias("predicted"))
    seen = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4)) > 0
    both = examples.where(seen).select("label").distinct().count() == 2
    vocabulary = examples.sparkSession.sparkContext.broadcast(
        learn_vocabulary(examples.where(seen) if both else examples))

    def column(texts: pd.Series) -> pd.Series:
        look_up = evidence(vocabulary.value)
        return pd.Series([text_measures(t, look_up) for t in texts])

    features = array_to_vector(F.pandas_udf(column, "array<double>")("text")).alias("features")
    measured = saved(examples.select("doc_id", F.col("label").cast("double").alias("label"), features).coalesce(8))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0).fit(measured.where(seen) if both else measured)
    probability = vector_to_array("probability")[1]
    raw = model.transform(measured.where(~seen)).select("label", probability.alias("raw"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        raw if both and not raw.isEmpty() else model.transform(measured).select("label", probability.alias("raw")))
    scored = calibration.transform(model.transform(docs.select("doc_id", features))
                                   .select("doc_id", probability.alias("raw")))
    # Isotonic steps are flat; a thousandth of the raw probability keeps the order inside them.
    score = F.least(F.greatest(0.999 * F.col("calibrated") + 0.001 * F.col("raw"), F.lit(0.0)), F.lit(1.0))
    return (scored.select("doc_id", score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
