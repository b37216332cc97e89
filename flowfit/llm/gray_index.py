"""Links between 64-bit fingerprints within a small Hamming distance.

Fingerprints are sorted by Gray rank, so neighbours differ in few bits.  Runs
of neighbours are grouped, and the bits on which a whole group agrees are
factored out into an upper node (a mask and a pattern); groups of groups are
factored again.  A search goes down from pairs of upper nodes, counts the
differences between their shared patterns, and drops a pair of groups with
everything below it as soon as the count exceeds the limit.

Across the cluster the top nodes are masked patterns too: the bits are cut
into blocks, and two fingerprints that differ in at most ``d`` bits agree on
all but ``d`` of them.  Each choice of agreeing blocks is a mask, and the
fingerprints that share a masked pattern lie under one node.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowfit.llm.common import saved

FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 13


def gray_rank(fingerprints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray code order."""
    rank = fingerprints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _factor(owner: np.ndarray, mask: np.ndarray, pattern: np.ndarray):
    """Group runs of up to FAN_OUT entries of one owner; return the groups'
    owner, mask, pattern, and first and number of their entries."""
    first_of_owner = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    position = np.arange(len(owner)) - np.repeat(first_of_owner, np.diff(np.r_[first_of_owner, len(owner)]))
    first = np.flatnonzero(position % FAN_OUT == 0)
    ones = np.bitwise_and.reduceat(pattern & mask, first)
    zeros = np.bitwise_and.reduceat(~pattern & mask, first)
    return owner[first], ones | zeros, ones, first, np.diff(np.r_[first, len(owner)])


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets of ``a`` and ``b`` pairwise; ``root`` names each entry's set."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        root[np.maximum(ra, rb)] = np.minimum(ra, rb)
        while (root[root] != root).any():
            root = root[root]


def linked_sets(owner: np.ndarray, fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """For entries sorted by owner and Gray rank: the first entry that each
    is linked to, directly or through others of the same owner."""
    full = np.full(len(fingerprints), ~np.uint64(0))
    levels = [(owner, full, fingerprints, None, None)]
    while len(levels[-1][0]) > len(np.unique(owner)):
        levels.append(_factor(*levels[-1][:3]))
    root = np.arange(len(fingerprints))
    top = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, top, top)]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            root = _merge(root, a, b)
            continue
        if len(a) > PAIRS_AT_ONCE:
            stack += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        first, count = levels[level][3:]
        pairs = count[a] * count[b]
        at = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        width = np.repeat(count[b], pairs)
        i, j = np.repeat(first[a], pairs) + at // width, np.repeat(first[b], pairs) + at % width
        _, mask, pattern, _, _ = levels[level - 1]
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_distance
        near &= (i < j) if level == 1 else (i <= j)
        if near.any():
            stack.append((level - 1, i[near], j[near]))
    return root


def _block_masks(blocks: int, max_distance: int) -> list[int]:
    """Signed 64-bit masks of every choice of ``blocks - max_distance`` blocks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    parts = [((1 << edges[k + 1]) - 1) ^ ((1 << edges[k]) - 1) for k in range(blocks)]
    masks = [sum(chosen) for chosen in combinations(parts, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(fingerprints: DataFrame, max_distance: int, node_rows: int = 4096,
                      task_rows: int = 16384) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct values of ``fingerprint``
    exactly as all pairs within ``max_distance`` bits would, without listing
    all those pairs: each task returns one edge per linked fingerprint.

    The number of blocks follows the number of fingerprints, so that a node
    holds few by chance.  A node above ``node_rows`` is cut into parts, and
    every pair of parts is searched in a task of its own.
    """
    count = max(1, fingerprints.count())
    blocks = max_distance + 1
    while count / 2 ** (64 * (blocks - max_distance) / blocks) > 64:
        blocks += 1
    masks = _block_masks(blocks, max_distance)
    nodes = (fingerprints.select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("choice", "mask"))
             .select("fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("node")))
    large = (nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > node_rows)
             .select("node", F.ceil(F.col("n") / node_rows).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64(F.lit(1), "fingerprint"), "parts")
    parts = (nodes.join(large, "node", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("fingerprint", "node", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .select("fingerprint", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("node")))
    tasks = -(-count * len(masks) // task_rows)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        owner, bits = pdf["node"].to_numpy(), pdf["fingerprint"].to_numpy().view(np.uint64)
        order = np.lexsort((gray_rank(bits), owner))
        owner, bits = owner[order], bits[order]
        root = linked_sets(owner, bits, max_distance)
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": bits[linked].view(np.int64), "b": bits[root[linked]].view(np.int64)})

    return (parts.groupBy(F.pmod(F.xxhash64(F.lit(2), "node"), F.lit(tasks)).alias("task"))
            .applyInPandas(search, "a long, b long"))
