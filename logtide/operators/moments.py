"""What was traded in the time before and after given moments, for one group of trades.

A symbol's sums change only when a trade enters or leaves a span, so they are worked out
at those moments alone and hold for the range of moments up to the next change.  Prices
are only ever added, never taken off a running sum, so no digits are lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def ranges_total(start: np.ndarray, end: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places, the sum of the values whose range [start, end) holds it.

    A range is cut into aligned pieces of 1, 2, 4... places, so its length hardly matters.
    """
    levels = []
    while True:
        total = np.zeros(size, dtype=values.dtype)
        open_ = start < end
        start, end, values = start[open_], end[open_], values[open_]
        odd = start % 2 == 1
        np.add.at(total, start[odd], values[odd])
        last = end % 2 == 1
        np.add.at(total, end[last] - 1, values[last])
        levels.append(total)
        if size <= 1:
            break
        start, end, size = (start + 1) // 2, end // 2, (size + 1) // 2
    total = levels.pop()
    while levels:
        finer = levels.pop()
        total = finer + np.repeat(total, 2)[:len(finer)]
    return total


def around_moments(span: int):
    """Function of a group's trades (``symbol``, ``time``, ``shares``, ``price``) and moments
    (``industry``, ``at``): shares traded less than ``span`` before and after each moment, the
    symbols traded on both sides, and the sum of their mean prices after over those before."""

    def measure(trades: pa.Table, moments: pa.Table) -> pa.Table:
        at = np.unique(moments["at"].to_numpy())
        m = len(at)
        if not m:
            return _result(moments, at, *(np.zeros(0, dtype=t) for t in (int, int, int, float)))
        low, high = at[0] - span, at[-1] + span
        time = trades["time"].to_numpy()
        symbol = trades["symbol"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        order = np.lexsort((time, symbol))
        order = order[(time[order] >= low) & (time[order] < high)]
        time, symbol = time[order], symbol[order]
        shares, price = (trades[c].to_numpy()[order] for c in ("shares", "price"))

        # The moments at which a trade comes to lie after, then before, then out of reach.
        ahead, behind, gone = (np.searchsorted(at, time + d, "right") for d in (-span, 0, span))
        after, before = np.zeros(m + 1, dtype=np.int64), np.zeros(m + 1, dtype=np.int64)
        for total, index, sign in ((after, ahead, 1), (after, behind, -1), (before, behind, 1), (before, gone, -1)):
            np.add.at(total, index, sign * shares)

        changes = np.unique(np.concatenate([symbol * (m + 1) + i for i in (ahead, behind, gone)]))
        changes = changes[changes % (m + 1) < m]
        changed, start = np.divmod(changes, m + 1)
        end = np.where(np.append(changed[1:] == changed[:-1], False), np.append(start[1:], m), m) if len(start) else start

        # A span covers the end of one cell of its own length and the start of the next.
        width, cells = high - low + 1, high // span - low // span + 1
        cell = symbol * cells + time // span - low // span
        so_far = pd.Series(price).groupby(cell).cumsum().to_numpy()
        to_come = pd.Series(price[::-1]).groupby(cell[::-1]).cumsum().to_numpy()[::-1]
        place = symbol * width + time - low

        def cut(moment: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Trades before the moment, and the sums of its cell's prices on both sides."""
            i = np.searchsorted(place, changed * width + moment - low)
            here = changed * cells + moment // span - low // span
            left = np.where(np.append(-1, cell)[i] == here, np.append(0.0, so_far)[i], 0.0)
            right = np.where(np.append(cell, -1)[i] == here, np.append(to_come, 0.0)[i], 0.0)
            return i, left, right

        moment = at[start]
        (first, _, opening), (middle, left, right), (last, closing, _) = (cut(moment + d) for d in (-span, 0, span))
        both = (first < middle) & (middle < last)
        ratio = ((right + closing)[both] / (last - middle)[both]) / ((opening + left)[both] / (middle - first)[both])
        start, end = start[both], end[both]
        return _result(moments, at, np.cumsum(before)[:m], np.cumsum(after)[:m],
                       ranges_total(start, end, np.ones(len(start), dtype=np.int64), m),
                       ranges_total(start, end, ratio, m))

    return measure


def _result(moments: pa.Table, at: np.ndarray, before, after, symbols, ratios) -> pa.Table:
    return pa.table({
        "industry": moments["industry"].combine_chunks().take(pa.array(np.zeros(len(at), dtype=np.int64))),
        "at": at, "before": before, "after": after, "symbols": symbols, "ratios": ratios})
