"""Per-stratum iterative proportional fitting, run inside Spark tasks.

This module holds the NumPy work that Spark runs once per stratum (see
``flowfit.operators.ipf``).  It imports nothing from the package so that it
can be shipped to Python workers by value.

Input rows of one stratum (the output of ``align_inputs``):

* ``kind == 'out'``  one per origin zone, ``value`` its outflow margin;
* ``kind == 'in'``   one per destination zone, ``value`` its inflow margin;
* ``kind == 'cell'`` one per seed cell, ``value`` its seed value;
* optional boolean ``grid``: on 'out'/'in' rows, whether the zone is on the
  axes of the seed grid, whose unlisted cells take ``seed_fill``.

Each sweep scales every origin row to its out margin and then every
destination column to its in margin; the factor is 0 when the target or the
current sum is 0.  The fit stops once no cell moves by ``tol`` or more during
a sweep, or after ``max_iter`` sweeps.  The fitted table always has the form
a[origin] * seed * b[destination]: zeros stay zero and odds ratios are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Dense matrices are used up to this many cells per stratum; larger strata
# iterate on the coordinates of their listed cells.  So do matrices of more than
# SMALL_MATRIX cells of which fewer than one in CELLS_PER_LISTED is listed: a
# listed cell takes several times as long as one of a matrix.
DENSE_LIMIT = 4_000_000
SMALL_MATRIX = 250_000
CELLS_PER_LISTED = 5
CHANGES_AT_ONCE = 4_000_000
CELLS_AT_ONCE = 500_000
ROWS_AT_ONCE = 50_000
OUTPUT = {"kind": object, "origin": object, "destination": object, "value": "Float64", "sweeps": "Int32",
          "converged": "boolean", "cells": "Int64", "max_out_error": "Float64", "max_in_error": "Float64"}


def _describe(key) -> str:
    plain = {k: (v.item() if hasattr(v, "item") else v) for k, v in key.items()}
    return ", ".join(f"{k}={v!r}" for k, v in plain.items())


def _factors(target: np.ndarray, current: np.ndarray) -> np.ndarray:
    out = np.zeros_like(current)
    np.divide(target, current, out=out, where=(current > 0) & (target > 0))
    return out


def _fit_dense(seed: np.ndarray, out_t: np.ndarray, in_t: np.ndarray, tol: float,
               max_iter: int):
    """Dense sweeps on factor vectors: the table is x = diag(a) seed diag(b).

    Scaling rows to their targets sets a = out / (seed @ b) and scaling
    columns sets b = in / (a @ seed); a factor stays 0 once its row or column
    has been emptied, exactly as when the table itself is rescaled.  A sweep
    is two matrix-vector products.  The exact stopping test (largest cell
    change below ``tol``) is evaluated only when a free lower bound allows it:
    a row's total change, divided by its cells, bounds its largest cell
    change from below.  Factors are folded into the seed before they can
    overflow (margins that cannot be met push a and b apart).
    """
    s = seed.copy()
    a = np.ones(s.shape[0])
    b = np.ones(s.shape[1])
    cells_per_row = np.maximum((s > 0).sum(axis=1), 1)
    r = s @ b
    sweeps, converged = 0, False
    for sweeps in range(1, max_iter + 1):
        a_old, b_old = a, b
        rows_old = a_old * r
        a = np.zeros_like(a_old)
        np.divide(out_t, r, out=a, where=(rows_old > 0) & (out_t > 0))
        c = a @ s
        cols = b_old * c
        b = np.zeros_like(b_old)
        np.divide(in_t, c, out=b, where=(cols > 0) & (in_t > 0))
        r = s @ b
        if (np.abs(a * r - rows_old) / cells_per_row).max(initial=0.0) < tol:
            change = np.abs(np.outer(a, b) - np.outer(a_old, b_old))
            change *= s
            if change.max(initial=0.0) < tol:
                converged = True
                break
        if a.max(initial=0.0) > 1e100 or b.max(initial=0.0) > 1e100:
            s = a[:, None] * s * b[None, :]
            a = (a > 0).astype(np.float64)
            b = (b > 0).astype(np.float64)
            r = s @ b
    return a[:, None] * s * b[None, :], sweeps, converged


def _fit_sparse(rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, out_t: np.ndarray,
                in_t: np.ndarray, tol: float, max_iter: int):
    """The same sweeps as ``_fit_dense`` on cell coordinates, for strata whose
    dense matrix would be too large or nearly empty: sums are ``bincount`` over
    the cells, a block of them at a time, so that hardly more than the cells
    takes memory.  The fitted values replace those in ``vals``."""
    s = vals
    n_o, n_d = len(out_t), len(in_t)
    blocks = [slice(i, i + CELLS_AT_ONCE) for i in range(0, len(s), CELLS_AT_ONCE)]

    def sums(at: np.ndarray, n: int, factor: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = np.zeros(n)
        for k in blocks:
            total += np.bincount(at[k], weights=s[k] * factor[of[k]], minlength=n)
        return total

    def moved() -> bool:
        return any((np.abs(a[rows[k]] * b[cols[k]] - a_old[rows[k]] * b_old[cols[k]]) * s[k]).max() >= tol for k in blocks)

    def fold() -> None:
        for k in blocks:
            s[k] = a[rows[k]] * s[k] * b[cols[k]]

    a = np.ones(n_o)
    b = np.ones(n_d)
    cells_per_row = np.maximum(np.bincount(rows, minlength=n_o), 1)
    r = sums(rows, n_o, b, cols)
    sweeps, converged = 0, False
    for sweeps in range(1, max_iter + 1):
        a_old, b_old = a, b
        rows_old = a_old * r
        a = np.zeros_like(a_old)
        np.divide(out_t, r, out=a, where=(rows_old > 0) & (out_t > 0))
        c = sums(cols, n_d, a, rows)
        cols_now = b_old * c
        b = np.zeros_like(b_old)
        np.divide(in_t, c, out=b, where=(cols_now > 0) & (in_t > 0))
        r = sums(rows, n_o, b, cols)
        if (np.abs(a * r - rows_old) / cells_per_row).max(initial=0.0) < tol and not moved():
            converged = True
            break
        if a.max(initial=0.0) > 1e100 or b.max(initial=0.0) > 1e100:
            fold()
            a = (a > 0).astype(np.float64)
            b = (b > 0).astype(np.float64)
            r = sums(rows, n_o, b, cols)
    fold()
    return s, sweeps, converged


class _FilledSeed:
    """A seed whose unlisted cells on the grid (origins ``on_o`` by
    destinations ``on_d``) hold ``fill``, without its matrix: a row's sum is
    that of ``fill`` in every cell plus what the listed cells differ by."""

    def __init__(self, rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, on_o: np.ndarray,
                 on_d: np.ndarray, fill: float):
        by_row = np.argsort(rows, kind="stable")
        self.rows, self.cols, self.vals = rows[by_row], cols[by_row], vals[by_row]
        self.on_o, self.on_d, self.fill = on_o, on_d, fill
        self.on_grid = on_o[self.rows] & on_d[self.cols]
        self.extra = self.vals - fill * self.on_grid

    def row_sums(self, b: np.ndarray) -> np.ndarray:
        return self._sums(self.rows, b[self.cols], self.on_o, b[self.on_d].sum())

    def col_sums(self, a: np.ndarray) -> np.ndarray:
        return self._sums(self.cols, a[self.rows], self.on_d, a[self.on_o].sum())

    def _sums(self, at: np.ndarray, factor: np.ndarray, on: np.ndarray, total: float) -> np.ndarray:
        filled = on * (self.fill * total)
        sums = filled + np.bincount(at, weights=self.extra * factor, minlength=len(on))
        return np.where(sums > 1e-14 * filled, sums, 0.0)  # the rest of a difference that is 0

    def positive_cells(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Positive cells of every row of the table diag(a) seed diag(b)."""
        reached = (a[self.rows] > 0) & (b[self.cols] > 0)
        listed = reached * ((self.vals > 0).astype(np.int64) - self.on_grid)
        filled = (self.on_o & (a > 0)) * np.count_nonzero(self.on_d & (b > 0))
        return filled + np.bincount(self.rows, weights=listed, minlength=len(a)).astype(np.int64)

    def moved(self, a: np.ndarray, b: np.ndarray, a_old: np.ndarray, b_old: np.ndarray, tol: float) -> bool:
        """Whether any cell changed by ``tol`` or more, a block of rows at a time."""
        step = max(1, CHANGES_AT_ONCE // len(b))
        for first in range(0, len(a), step):
            block = slice(first, first + step)
            change = np.abs(np.outer(a[block], b) - np.outer(a_old[block], b_old))
            seed = self.fill * np.outer(self.on_o[block], self.on_d)
            cells = slice(*np.searchsorted(self.rows, [first, first + step]))
            seed[self.rows[cells] - first, self.cols[cells]] = self.vals[cells]
            if (change * seed).max(initial=0.0) >= tol:
                return True
        return False


def _fit_filled(seed: _FilledSeed, out_t: np.ndarray, in_t: np.ndarray, tol: float, max_iter: int):
    """The same sweeps as ``_fit_dense``; returns the factors a and b, whose
    table is diag(a) seed diag(b).  Margins that can't be met push the factors
    apart, but their cells stop moving long before that could overflow; with a
    tolerance too small to notice, the fit ends there, not converged."""
    a, b = np.ones(len(out_t)), np.ones(len(in_t))
    cells_per_row = np.maximum(seed.positive_cells(a, b), 1)
    r = seed.row_sums(b)
    sweeps = 0
    for sweeps in range(1, max_iter + 1):
        a_old, b_old, rows_old = a, b, a * r
        a = _factors(np.where(a_old > 0, out_t, 0.0), r)
        b = _factors(np.where(b_old > 0, in_t, 0.0), seed.col_sums(a))
        r = seed.row_sums(b)
        if ((np.abs(a * r - rows_old) / cells_per_row).max(initial=0.0) < tol
                and not seed.moved(a, b, a_old, b_old, tol)):
            return a, b, sweeps, True
        if max(a.max(initial=0.0), b.max(initial=0.0)) > 1e100:
            break
    return a, b, sweeps, False


def fit_stratum(pdf: pd.DataFrame, key: dict, mode: str, seed_fill: float, tol: float,
                max_iter: int, dense_limit: int = DENSE_LIMIT, listed_only: bool = False) -> pd.DataFrame:
    """The rows of ``fit_in_parts`` in one table."""
    parts = list(fit_in_parts(pdf, key, mode, seed_fill, tol, max_iter, dense_limit, listed_only))
    return pd.concat(parts, ignore_index=True) if parts else _empty()


def fit_in_parts(pdf: pd.DataFrame | Iterable[pd.DataFrame], key: dict, mode: str, seed_fill: float, tol: float,
                 max_iter: int, dense_limit: int = DENSE_LIMIT, listed_only: bool = False) -> Iterator[pd.DataFrame]:
    """Fit one stratum; yields fitted cells and one row of diagnostics, in
    tables of up to ROWS_AT_ONCE rows: names and nulls take several times the
    memory of the arrays that the fit works on.  The stratum may come in parts
    too, of which only the numbers are kept.

    ``mode='counts'``: margins must have equal totals; returns fitted counts.
    ``mode='proportions'``: margins are divided by their own totals, and the
    fitted shares are rescaled to the outflow total.

    A stratum with a fill and a matrix of more than ``dense_limit`` cells
    returns the factor of every zone (``kind`` 'out' and 'in') instead of its
    cells, which are the products origin factor * seed * destination factor.
    With ``listed_only``, fitted cells that the seed doesn't list are counted
    in the diagnostics but not returned.
    """
    where = _describe(key)
    outs, ins, cells = _split([pdf] if isinstance(pdf, pd.DataFrame) else pdf)
    del pdf
    if len(outs) + len(ins) == 0:
        return
    if len(cells["value"]) == 0 and seed_fill == 0:
        raise ValueError(f"stratum {where}: margins but no seed cell")
    for name, part in (("out margin", outs), ("in margin", ins), ("seed", cells)):
        v = np.asarray(part["value"], dtype=np.float64)
        if np.isnan(v).any():
            raise ValueError(f"stratum {where}: null or NaN {name}")
        if (v < 0).any():
            raise ValueError(f"stratum {where}: negative {name}")

    origins = outs["origin"].to_numpy()
    dests = ins["destination"].to_numpy()
    o_index = pd.Index(origins)
    d_index = pd.Index(dests)
    out_m = outs["value"].to_numpy(dtype=np.float64)
    in_m = ins["value"].to_numpy(dtype=np.float64)
    total_out, total_in = out_m.sum(), in_m.sum()

    if mode == "counts":
        if abs(total_out - total_in) > 1e-9 * max(1.0, abs(total_out)):
            raise ValueError(f"stratum {where}: unequal margin totals "
                             f"(out {total_out:g}, in {total_in:g})")
        out_t, in_t, scale = out_m, in_m, 1.0
    else:
        out_t = out_m / total_out if total_out > 0 else np.zeros_like(out_m)
        in_t = in_m / total_in if total_in > 0 else np.zeros_like(in_m)
        scale = total_out

    ri = _places(o_index, cells.pop("origin"))
    ci = _places(d_index, cells.pop("destination"))
    if (ri < 0).any() or (ci < 0).any():
        raise ValueError(f"stratum {where}: seed cell off the margin axes")
    sv = cells.pop("value")
    del cells, part, v
    n_o, n_d = len(origins), len(dests)

    og = outs["grid"].to_numpy(dtype=bool) if "grid" in outs else np.ones(n_o, bool)
    dg = ins["grid"].to_numpy(dtype=bool) if "grid" in ins else np.ones(n_d, bool)

    if seed_fill > 0 and n_o * n_d > dense_limit:
        seed = _FilledSeed(ri, ci, sv, og, dg, seed_fill)
        a, b, sweeps, converged = _fit_filled(seed, out_t, in_t, tol, max_iter)
        total = (a * seed.row_sums(b)).sum()
        if mode != "counts":
            a = a * (scale / total) if total > 0 else np.zeros_like(a)
        yield from _rows(key, "out", origins, None, a)
        yield from _rows(key, "in", None, dests, b)
        yield _diagnostics(key, sweeps, converged, int(seed.positive_cells(a, b).sum()),
                           a * seed.row_sums(b) - out_t * scale, b * seed.col_sums(a) - in_t * scale)
        return
    thin = seed_fill == 0 and n_o * n_d > max(SMALL_MATRIX, CELLS_PER_LISTED * len(sv))
    if n_o * n_d <= dense_limit and not thin:
        seed = np.zeros((n_o, n_d))
        seed[np.ix_(og, dg)] = seed_fill
        seed[ri, ci] = sv
        x, sweeps, converged = _fit_dense(seed, out_t, in_t, tol, max_iter)
        total = x.sum()
        if mode != "counts":
            x = x * (scale / total) if total > 0 else np.zeros_like(x)
        row_sum, col_sum = x.sum(axis=1), x.sum(axis=0)
        positive = np.count_nonzero(x > 0)
        nz_r, nz_c = (ri, ci) if listed_only else np.nonzero(x > 0)
        fitted = x[nz_r, nz_c]
        nz_r, nz_c, fitted = nz_r[fitted > 0], nz_c[fitted > 0], fitted[fitted > 0]
    else:
        keep = sv > 0
        if not keep.all():
            ri, ci, sv = ri[keep], ci[keep], sv[keep]
        x, sweeps, converged = _fit_sparse(ri, ci, sv, out_t, in_t, tol, max_iter)
        total = x.sum()
        if mode != "counts":
            x *= scale / total if total > 0 else 0.0
        row_sum = np.bincount(ri, weights=x, minlength=n_o)
        col_sum = np.bincount(ci, weights=x, minlength=n_d)
        pos = x > 0
        positive = np.count_nonzero(pos)
        nz_r, nz_c, fitted = (ri, ci, x) if pos.all() else (ri[pos], ci[pos], x[pos])

    for first in range(0, len(fitted), ROWS_AT_ONCE):
        some = slice(first, first + ROWS_AT_ONCE)
        yield from _rows(key, "cell", origins[nz_r[some]], dests[nz_c[some]], fitted[some])
    yield _diagnostics(key, sweeps, converged, positive, row_sum - out_t * scale, col_sum - in_t * scale)


def _split(parts: Iterable[pd.DataFrame]) -> tuple[pd.DataFrame, pd.DataFrame, dict]:
    """Out margins, in margins and the columns of the cells.  Many small arrays
    are joined now and then, since the memory of each by itself isn't returned.
    Zones of cells are kept as short numbers beside each joined array's zones."""
    outs, ins, cells = [], [], {"origin": [], "destination": [], "value": []}
    joined = {name: [] for name in cells}

    def join() -> None:
        for name, column in cells.items():
            whole = np.concatenate(column)
            column.clear()
            if name != "value":
                numbers, zones = pd.factorize(whole, use_na_sentinel=False)
                whole = numbers.astype(np.int32), zones
            joined[name].append(whole)

    for part in parts:
        kind = part["kind"].to_numpy()
        outs.append(part[kind == "out"])
        ins.append(part[kind == "in"])
        for name, column in cells.items():
            numbers = {"dtype": np.float64, "na_value": np.nan} if name == "value" else {}
            column.append(part[name].to_numpy(**numbers)[kind == "cell"])
        if sum(map(len, cells["value"])) > CELLS_AT_ONCE:
            join()
    if cells["value"]:
        join()
    joined["value"] = np.concatenate(joined["value"])
    return pd.concat(outs, ignore_index=True), pd.concat(ins, ignore_index=True), joined


def _places(axis: pd.Index, column: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Places on ``axis`` of a column of zones from ``_split``, -1 if missing."""
    return np.concatenate([axis.get_indexer(zones).astype(np.int32)[numbers] for numbers, zones in column])


def _rows(key: dict, kind: str, origin: np.ndarray | None, destination: np.ndarray | None,
          value: np.ndarray) -> Iterator[pd.DataFrame]:
    for first in range(0, len(value), ROWS_AT_ONCE):
        some = slice(first, first + ROWS_AT_ONCE)
        names = [None if zones is None else zones[some].astype(object) for zones in (origin, destination)]
        yield _table(key, len(value[some]), kind=kind, origin=names[0], destination=names[1], value=value[some])


def _diagnostics(key: dict, sweeps: int, converged: bool, cells: int, out_error: np.ndarray,
                 in_error: np.ndarray) -> pd.DataFrame:
    return _table(key, 1, kind="stat", sweeps=sweeps, converged=converged, cells=cells,
                  max_out_error=float(np.abs(out_error).max(initial=0.0)),
                  max_in_error=float(np.abs(in_error).max(initial=0.0)))


def _table(key: dict, n: int, **columns) -> pd.DataFrame:
    """``n`` rows of the fit's output, null in columns that aren't given."""
    table = pd.DataFrame({name: pd.Series(columns.get(name), index=range(n), dtype=dtype) for name, dtype in OUTPUT.items()})
    return table.assign(**key)


def _empty() -> pd.DataFrame:
    return pd.DataFrame({c: [] for c in OUTPUT})
