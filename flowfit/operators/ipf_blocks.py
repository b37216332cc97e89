"""Sweeps over blocks of cells, run inside Spark tasks.

This module holds the NumPy work of ``flowfit.operators.ipf_distributed``.  It
imports nothing from the package so that it can be shipped to Python workers
by value.

A block has all cells of its origins, so it finds their factors alone.  Its
parts of the destinations' sums go to the blocks of these, which return the
factors.  Everything is a pair of a block's number and ``(kind, content)``.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def same_block(number: int) -> int:
    """The partition of a block."""
    return number


def _ratio(target: np.ndarray, current: np.ndarray) -> np.ndarray:
    return np.divide(target, current, out=np.zeros_like(current), where=(current > 0) & (target > 0))


def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """All cells of a block in one row."""
    c = {name: rows[name].to_numpy() for name in ("o", "d", "s", "stratum", "to_block", "out_target", "in_target")}
    order = np.lexsort((c["d"], c["o"]))
    c = {name: column[order] for name, column in c.items()}
    origins, first_o, row = np.unique(c["o"], return_index=True, return_inverse=True)
    destinations, first_d, col = np.unique(c["d"], return_index=True, return_inverse=True)
    to = c["to_block"][first_d]
    block = {"s": c["s"], "row": row.astype(np.int32), "col": col.astype(np.int32), "starts": first_o,
             "origins": origins, "destinations": destinations, "out_target": c["out_target"][first_o],
             "in_target": c["in_target"][first_d], "row_stratum": c["stratum"][first_o],
             "col_stratum": c["stratum"][first_d], "to": {int(j): np.flatnonzero(to == j) for j in np.unique(to)}}
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([pickle.dumps(block)], pa.binary())})


def announce(item: tuple) -> Iterator[tuple]:
    """Tells other blocks which of their destinations this one has cells of."""
    number, (_, block) = item
    for j, at in block["to"].items():
        yield j, ("link", (number, block["destinations"][at], block["in_target"][at]))


def link(parts: Iterable[tuple]) -> Iterator[tuple]:
    """A block's destinations, and where the sums of each other block belong."""
    links, number = [], None
    for number, (_, content) in parts:
        links.append(content)
    if links:
        _, first, at = np.unique(np.concatenate([codes for _, codes, _ in links]), return_index=True, return_inverse=True)
        ends = np.cumsum([len(codes) for _, codes, _ in links])
        yield number, ("ends", {"target": np.concatenate([t for *_, t in links])[first],
                                "at": dict(zip([i for i, *_ in links], np.split(at, ends[:-1])))})


def _received(parts: Iterable[tuple], strata: int) -> tuple[int, dict, dict] | None:
    """A block's cells and its state after a whole sweep.  Strata found to have
    stopped moving with the sweep before keep the factors they had then."""
    number = cells = state = None
    replies = []
    for number, (kind, content) in parts:
        if kind == "cells":
            cells = content
        elif kind == "state":
            state = content
        else:
            replies.append(content)
    if cells is None:
        return None
    if state is None:
        state = {"a": np.ones(len(cells["origins"])), "b": np.ones(len(cells["destinations"])), "before": None,
                 "sweep": 0, "stopped": np.zeros(strata, np.int64)}
    if replies:
        b = np.empty_like(state["b"])
        for j, factors, settled in replies:
            b[cells["to"][j]] = factors
        stopped = np.where(settled & (state["stopped"] == 0), state["sweep"] - 1, state["stopped"])
        a_before, b_before = state["before"], state["b"]
        state = {"a": np.where(stopped[cells["row_stratum"]] > 0, a_before, state["a"]),
                 "b": np.where(stopped[cells["col_stratum"]] > 0, b_before, b), "before": (a_before, b_before),
                 "sweep": state["sweep"], "stopped": stopped}
    return number, cells, state


def scale_origins(parts: Iterable[tuple], blocks: int, strata: int) -> Iterator[tuple]:
    """First half of a sweep; also how far the sweep before moved any cell."""
    found = _received(parts, strata)
    if found is None:
        return
    number, cells, now = found
    a, b, row, col, s = now["a"], now["b"], cells["row"], cells["col"], cells["s"]
    moved = np.full(strata, -1.0 if now["before"] else np.inf)
    if now["before"]:
        a_before, b_before = now["before"]
        change = s * np.abs(a[row] * b[col] - a_before[row] * b_before[col])
        np.maximum.at(moved, cells["row_stratum"], np.maximum.reduceat(change, cells["starts"]))
    scaled = _ratio(cells["out_target"], np.bincount(row, s * b[col], len(a)))
    scaled = np.where(now["stopped"][cells["row_stratum"]] > 0, a, scaled)
    yield number, ("state", now | {"a": scaled, "before": a, "sweep": now["sweep"] + 1})
    sums = np.bincount(col, s * scaled[row], len(b))
    for j in range(blocks):
        yield j, ("sums", (number, sums[cells["to"][j]] if j in cells["to"] else None, moved))


def scale_destinations(parts: Iterable[tuple], tol: float) -> Iterator[tuple]:
    """Second half of a sweep, and which strata the sweep before left as they were."""
    number = ends = None
    sums = []
    for number, (kind, content) in parts:
        if kind == "ends":
            ends = content
        else:
            sums.append(content)
    if ends is None:
        return
    sums.sort(key=lambda part: part[0])  # the same result in every run
    total = np.zeros(len(ends["target"]))
    for i, part, _ in sums:
        if part is not None:
            total += np.bincount(ends["at"][i], part, len(total))
    factors, settled = _ratio(ends["target"], total), np.max([moved for *_, moved in sums], axis=0) < tol
    for i, at in ends["at"].items():
        yield i, ("factors", (number, factors[at], settled))


def progress(item: tuple) -> tuple[np.ndarray, float]:
    """The sweep at which each stratum stopped, or 0, and the largest factor."""
    _, (_, state) = item
    return state["stopped"], max(state["a"].max(), state["b"].max())


def fold(parts: Iterable[tuple], strata: int) -> Iterator[tuple]:
    """Multiplies the factors into the cells and resets them to 1; emptied rows
    and columns keep their 0."""
    found = _received(parts, strata)
    if found is None:
        return
    number, cells, now = found
    yield number, ("cells", cells | {"s": now["a"][cells["row"]] * cells["s"] * now["b"][cells["col"]]})
    yield number, ("state", now | {"a": np.sign(now["a"]), "b": np.sign(now["b"]), "before": None})


def unpack(batches: Iterable[pa.RecordBatch], at_once: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The cells of folded blocks, a row for each."""
    for batch in batches:
        for content in batch.column(0):
            cells = pickle.loads(content.as_py())
            for first in range(0, len(cells["s"]), at_once):
                some = slice(first, first + at_once)
                yield pa.RecordBatch.from_pydict({"o": cells["origins"][cells["row"][some]],
                                                  "d": cells["destinations"][cells["col"][some]], "x": cells["s"][some]})
