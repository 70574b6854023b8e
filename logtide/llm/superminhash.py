"""SuperMinHash signatures of many sets at once.

Each element draws a random permutation of the signature's places and one
uniform number per place; place ``p`` keeps the smallest ``rank + uniform`` any
element offers it, where ``rank`` is the place's position in that element's
permutation.  One element's ranks differ from each other, so its values are
correlated and estimates vary less than with independent hashes.  Ranks are
dealt in rising order, so a set is finished as soon as all its places hold
values below the next rank; large sets stop after one or two ranks.
"""

from __future__ import annotations

import numpy as np

from logtide.llm.words import U64, mix, owners

#: Elements handled at once; bounds the permutations held in memory.
BLOCK = 1 << 15


def signatures(hashes: np.ndarray, firsts: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` 32-bit values per set (``hashes[firsts[i]:firsts[i + 1]]``).

    Two sets agree in a place with the probability of their Jaccard similarity.
    Empty sets get rows of the largest value; leave them out of comparisons.
    """
    best = np.full((len(firsts) - 1, places), np.inf)
    text = owners(firsts)
    for start in range(0, len(hashes), BLOCK):
        _offer(best, hashes[start:start + BLOCK], text[start:start + BLOCK])
    # The value itself identifies the element that gave it, up to its 53 bits.
    return (mix(best.view(U64)) >> U64(32)).astype(np.uint32)


def _offer(best: np.ndarray, elements: np.ndarray, text: np.ndarray) -> None:
    """Let a block of elements lower the values of their sets, rank by rank."""
    places = best.shape[1]
    order = np.tile(np.arange(places, dtype=np.uint16), (len(elements), 1))
    flat, row = best.reshape(-1), np.arange(len(elements))
    for rank in range(places):
        worst = best[text[0]:text[-1] + 1].max(axis=1)
        open_rows = worst[text - text[0]] > rank
        if not open_rows.any():
            return
        if open_rows.mean() < 0.7:
            order, elements, text = order[open_rows], elements[open_rows], text[open_rows]
            row = np.arange(len(elements))
        draw = mix(elements, rank + 11)
        # One step of a Fisher-Yates shuffle of each element's places.
        pick = rank + ((draw & U64(0xFFFFFFFF)) * U64(places - rank) >> U64(32)).astype(np.int64)
        place = order[row, pick].astype(np.int64)
        order[row, pick] = order[:, rank]
        np.minimum.at(flat, text * places + place, rank + (draw >> U64(32)) * 2.0 ** -32)
