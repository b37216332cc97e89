"""Language of texts, word by word, by a linear-chain conditional random field.

Each word is described by its affixes, character n-grams and, if frequent in
the examples, by itself (the lexicon).  Weights of these features for each
language and of the transitions between languages are learned together.  The
forward-backward algorithm then gives every word's probability of being in
each language, given its neighbours, so texts that switch languages are
labelled part by part; a text's language is the one with most of its words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved

WORD = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 16
CHAIN = 64
CACHED_WORDS = 400_000
LETTERS_AT_ONCE = 2_000_000
UNKNOWN = "und"


@lru_cache(maxsize=1 << 18)
def _bucket(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % BUCKETS


def word_features(word: str, lexicon: frozenset[str]) -> list[int]:
    """Hashed features of a lower-case word: its ends, the pairs and triples
    of characters inside it, and the word itself if it is in the lexicon."""
    marked = f"<{word}>"
    names = ["p" + word[:2], "p" + word[:3], "s" + word[-2:], "s" + word[-3:], "s" + word[-4:],
             *map("".join, zip(marked, marked[1:])), *map("".join, zip(marked, marked[1:], marked[2:]))]
    if word in lexicon:
        names.append("w" + word)
    return list(map(_bucket, dict.fromkeys(names)))


def word_scores(words: list[str], lexicon: frozenset[str], weights: np.ndarray) -> np.ndarray:
    """Summed feature weights of each word for each language."""
    features = [word_features(w, lexicon) for w in words]
    first = np.cumsum([0, *map(len, features)])[:-1]
    return np.add.reduceat(weights[np.fromiter(chain.from_iterable(features), np.int64)], first)


def posteriors(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains of equal length.

    ``emission`` is (chains, length, languages), ``transition`` (languages,
    languages), both log weights.  Returns every word's probabilities and the
    expected number of transitions, summed over chains.
    """
    score = np.exp(emission - emission.max(2, keepdims=True))
    step, length = np.exp(transition), emission.shape[1]
    forward, backward = np.empty_like(score), np.ones_like(score)
    forward[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
    for t in range(1, length):
        reach = (forward[:, t - 1] @ step) * score[:, t]
        forward[:, t] = reach / reach.sum(1, keepdims=True)
    expected = np.zeros_like(step)
    for t in range(length - 2, -1, -1):
        after = score[:, t + 1] * backward[:, t + 1]
        back = after @ step.T
        total = (forward[:, t] * back).sum(1, keepdims=True)
        expected += (forward[:, t] / total).T @ after * step
        backward[:, t] = back / back.sum(1, keepdims=True)
    joint = forward * backward
    return joint / joint.sum(2, keepdims=True), expected


def fit(chains: list[tuple[list[str], list[int]]], languages: int, lexicon_size: int = 4_000, epochs: int = 4):
    """Learn (lexicon, feature weights, transitions) from chains of words and
    their languages, all of one length, by gradient steps on the conditional
    likelihood."""
    counts = Counter(w for words, _ in chains for w in words)
    lexicon = frozenset(w for w, _ in sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:lexicon_size])
    known = {w: word_features(w, lexicon) for w in counts}
    weights, transition = np.zeros((BUCKETS, languages)), np.zeros((languages, languages))
    scale, scale_t = np.full(weights.shape, 1e-2), np.full(transition.shape, 1e-2)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(chains))
        for start in range(0, len(order), 64):
            batch = [chains[k] for k in order[start:start + 64]]
            features = [known[w] for words, _ in batch for w in words]
            first = np.cumsum([0, *map(len, features)])[:-1]
            flat = np.concatenate(features).astype(np.int64)
            truth = np.eye(languages)[np.array([y for _, y in batch])]
            emission = np.add.reduceat(weights[flat], first).reshape(truth.shape)
            probability, expected = posteriors(emission, transition)
            error = (truth - probability).reshape(-1, languages) / len(batch)
            rows, inverse = np.unique(flat, return_inverse=True)
            each = np.repeat(error, np.diff(np.r_[first, len(flat)]), axis=0)
            slope = np.stack([np.bincount(inverse, each[:, k], len(rows)) for k in range(languages)], 1)
            slope -= 1e-4 * weights[rows]
            slope_t = (np.einsum("ctk,ctl->kl", truth[:, :-1], truth[:, 1:]) - expected) / len(batch) - 1e-3 * transition
            scale[rows] += slope ** 2
            scale_t += slope_t ** 2
            weights[rows] += 0.2 * slope / np.sqrt(scale[rows])
            transition += 0.1 * slope_t / np.sqrt(scale_t)
    return lexicon, weights.astype(np.float32), transition.astype(np.float32)


def training_chains(examples: pd.DataFrame, languages: list[str], length: int, chains: int = 6_000):
    """Chains of words, a third of them spliced from two texts at a random
    word so that switches of language occur.  ``examples`` has ``words``
    (runs from all over the texts) and ``lang``."""
    rng = np.random.default_rng(1)
    by_language = [g["words"].tolist() for _, g in examples.groupby("lang")]
    made = []
    for _ in range(chains):
        a, b = rng.integers(len(languages), size=2)
        cut = int(rng.integers(1, length)) if rng.random() < 1 / 3 else length
        parts = [(k, by_language[k][rng.integers(len(by_language[k]))], n) for k, n in ((a, cut), (b, length - cut))]
        words = [w for _, run, n in parts for w in (list(run) * (n // len(run) + 1))[:n]]
        made.append((words, [int(k) for k, _, n in parts for _ in range(n)]))
    return made


def sample_runs(docs: DataFrame, max_per_language: int, length: int) -> pd.DataFrame:
    """Runs of words, one from a random place of each of at most
    ``max_per_language`` texts of every language."""
    def run(texts: pd.Series) -> pd.Series:
        def pick(text: str) -> list[str]:
            words = WORD.findall(text.lower())
            start = zlib.crc32(text.encode("utf-8", "surrogatepass")) % max(1, len(words) - length + 1)
            return words[start:start + length]
        return pd.Series([pick(t) for t in texts])

    ids = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    share = saved(ids.groupBy("lang").agg((F.lit(2.0 * max_per_language) / F.count(F.lit(1))).alias("share")))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.col("share") * (1 << 20)
    runs = (docs.where(F.col("text").isNotNull()).join(F.broadcast(share), "lang").where(drawn)
            .select("lang", F.pandas_udf(run, "array<string>")("text").alias("words")).toPandas())
    return runs[runs["words"].map(len) > 0]


def document_languages(docs: DataFrame, examples: DataFrame, max_per_language: int = 2_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1, the share of the text's
    words in that language) for every row of ``docs``.

    The model learns from ``examples`` (``doc_id``, ``text``, ``lang``), about
    ``2 * max_per_language`` texts of each language at most.  Texts that are
    null or have no letter get ``und`` and score 0; so does every text if
    there is no example.
    """
    sample = sample_runs(examples, max_per_language, CHAIN)
    languages = sorted(sample["lang"].unique())
    if not languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    model = fit(training_chains(sample, languages, CHAIN // 2), len(languages))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon, weights, transition = shared.value
        number, table = {}, np.zeros((CACHED_WORDS, len(languages)), np.float32)

        def emissions(words: list[str]) -> np.ndarray:
            new = [w for w in dict.fromkeys(words) if w not in number]
            if len(number) + len(new) > CACHED_WORDS:
                if number:
                    number.clear()
                    return emissions(words)
                half = len(words) // 2
                return np.concatenate([emissions(words[:half]), emissions(words[half:])])
            if new:
                table[len(number):len(number) + len(new)] = word_scores(new, lexicon, weights)
                number.update(zip(new, range(len(number), len(number) + len(new))))
            return table[np.fromiter(map(number.__getitem__, words), np.int64, len(words))]

        def predict(texts: list[str | None]) -> tuple[list[str], list[float]]:
            # WORD also takes characters like ² and ½ for letters.
            words = [WORD.findall(t.lower()) if t and any(map(str.isalpha, t)) else [] for t in texts]
            sizes = np.array([len(w) for w in words])
            chains = -(-sizes // CHAIN)
            if not chains.sum():
                return [UNKNOWN] * len(texts), [0.0] * len(texts)
            # Each text fills whole chains; the places left over carry no evidence and are not counted.
            padded = np.zeros((chains.sum() * CHAIN, len(languages)), np.float32)
            begin = np.repeat((np.cumsum(chains) - chains) * CHAIN, sizes)
            place = begin + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            padded[place] = emissions([w for run in words for w in run])
            each = posteriors(padded.reshape(-1, CHAIN, len(languages)), transition)[0].reshape(padded.shape)[place]
            owner = np.repeat(np.arange(len(texts)), sizes)
            share = np.stack([np.bincount(owner, each[:, k], len(texts)) for k in range(len(languages))], 1)
            share /= np.maximum(sizes, 1)[:, None]
            best = share.argmax(1)
            return ([languages[k] if n else UNKNOWN for k, n in zip(best, sizes)],
                    np.clip(share.max(1), 0, 1).tolist())

        for pdf in batches:
            letters = pdf["text"].str.len().fillna(0).astype("int64").cumsum()
            for _, part in pdf.groupby(letters // LETTERS_AT_ONCE):
                named, score = predict(part["text"].tolist())
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": named, "score": score})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(label, f"doc_id {id_type}, lang_pred string, score double")
