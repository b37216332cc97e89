"""Near-duplicates by SimHash fingerprints."""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved
from flowfit.llm.components import component_roots
from flowfit.llm.gray_index import fingerprint_links

SEED = 42
SHINGLES_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int) -> int:
    """Unsigned 64-bit SimHash of the text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    total, set_bits = len(words) - width + 1, np.zeros(64, np.int64)
    for _ in range(0, total, SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and signed 64-bit ``fingerprint`` of every row's whole text."""
    def column(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.pandas_udf(column, "long")("text").alias("fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): doc_id,
    fingerprint (16 hex digits) and component_id, the smallest doc_id
    reachable over links of at most ``max_distance`` differing bits.

    Null and empty texts have fingerprint zero and are linked like others.
    Equal fingerprints are collapsed first, so copies cost one row each.
    Null ids are never a component's id unless it has no other.
    """
    rows = saved(fingerprints(docs, shingle_words))
    distinct = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    roots = component_roots(fingerprint_links(distinct, max_distance))
    members = saved(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    # Saved before the join, so that the members of a very large component can be split over tasks.
    names = saved(members.groupBy("root").agg(F.min("first_id").alias("component_id")))
    named = members.join(names, "root")
    return rows.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
