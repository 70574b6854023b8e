"""Vectorised words, hashes and shingles over batches of whole texts.

A batch is one buffer of UTF-8 bytes with the texts laid end to end.  Words are
maximal runs of bytes other than space and the control characters tab to
carriage return; every other byte of UTF-8 belongs to a word, so the rule needs
no decoding.  All functions are numpy over the batch: no loop over texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_SEED = 0x9E3779B97F4A7C15
#: Odd, and 5 modulo 8, so that its powers repeat only after 2**62 steps.
_RADIX = 0xD1342543DE82EF95
_INVERSE = pow(_RADIX, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Everything but ASCII letters and the bytes of other characters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values (a bijection for each salt)."""
    x = values + U64((_SEED * (2 * salt + 1)) % (1 << 64))
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


BYTE_CODES = mix(np.arange(256, dtype=U64), 7)


def _powers(radix: int, count: int) -> np.ndarray:
    out = np.full(count, U64(radix))
    out[0] = 1
    return np.multiply.accumulate(out)


#: Bytes hashed at once, unless a single word is longer.
STRIDE = 1 << 19
_UP, _DOWN = _powers(_RADIX, STRIDE + 1), _powers(_INVERSE, STRIDE + 1)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and each text's start plus the total end
    (64-bit, so a batch may exceed 2 GB).  A null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(ends), np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def word_spans(buffer: np.ndarray, offsets: np.ndarray,
               gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each text (with the
    total count last).  Words never cross from one text into the next.  ``gap``
    marks the bytes between words."""
    inside = ~gap[buffer]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(buffer))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def span_hashes(buffer: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, from running sums over the buffer.
    Spans are in rising order and do not overlap."""
    out, done = np.empty(len(starts), U64), 0
    while done < len(starts):
        base = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, base + STRIDE, side="right")))
        size = int(ends[upto - 1] - base)
        up, down = (_UP, _DOWN) if size <= STRIDE else (_powers(_RADIX, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, U64)
        np.cumsum(BYTE_CODES[buffer[base:base + size]] * up[:size], out=sums[1:])
        first, last = starts[done:upto] - base, ends[done:upto] - base
        # Times the start's inverse power: the hash no longer depends on the place.
        out[done:upto] = mix((sums[last] - sums[first]) * down[first] + (last - first).astype(U64))
        done = upto
    return out


def owners(firsts: np.ndarray) -> np.ndarray:
    """The text number of each item, given each text's first item."""
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's first run.  A text
    with fewer words has one run of them all; one without words has none."""
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    run_firsts = np.concatenate(([0], np.cumsum(runs)))
    start = np.arange(run_firsts[-1]) - np.repeat(run_firsts[:-1] - firsts[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    out = length.astype(U64)
    for k in range(size):
        at = np.minimum(start + k, max(len(words) - 1, 0))
        out = np.where(k < length, mix(out * U64(_RADIX) + words[at]), out)
    return out, run_firsts


def distinct_per_text(hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in rising order, and their firsts."""
    hashes = hashes.copy()
    for a, b in zip(firsts[:-1], firsts[1:]):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[firsts[:-1][np.diff(firsts) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[firsts]
