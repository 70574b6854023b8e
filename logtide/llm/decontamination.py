"""Benchmark passages in documents, found despite small edits.

The CGK embedding reads a text with a random walk: at each step it emits the
current byte and then moves on or stays, as a random bit for that step and byte
says.  Two texts that differ by few edits soon walk in step again, so their edit
distance becomes a small Hamming distance.  The bytes emitted up to some steps are
hashed: equal hashes make a candidate.

Every word of a benchmark item starts several such walks, and so does every word
of every document.  Text after punctuation and each character of a script written
without spaces count as words here.  Few steps survive more edits but also meet by chance more
often, so an item is listed under only as many samples, the longest first, as
its length needs to be found with a chance of ``RECALL`` when it has the most
edits allowed.  Each candidate places a window in the document.  The edit
distances of the item's blocks add up to a lower bound, computed for many
candidates at once; the exact edit distance decides on those that are left.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, ready, slices
from logtide.llm.words import LOWER, SPACE, U64, mix, text_buffer, word_spans

#: Edits allowed, as a share of the item's characters.
MOST_EDITS = 0.2
#: Chance to find an item with the most edits allowed.
RECALL = 0.95
#: Independent walks, and the steps after which each is sampled.
WALKS, READS = 2, (26, 22, 19, 16)
SAMPLES = WALKS * len(READS)
#: Bytes that a walk may touch.
REACH = max(READS)
#: Shorter items would be found by chance if edits were allowed: only exact copies count.
LEAST_BYTES = 16
#: Shorter items say nothing about where a document comes from.
TELLING_BYTES = 40
#: Items of about one length, and edited copies of each, on which recall is measured.
TRIAL_ITEMS, TRIAL_COPIES = 64, 8
#: Benchmark text searched for in one pass over the documents; more takes more passes.
INDEX_BYTES = 4 << 20
#: Walks made at once, so that their places stay in the processor's cache.
BLOCK = 1 << 14
#: Characters in a block of an item, and candidates whose blocks are compared at once.
BITS, TOGETHER = 64, 4096

_PLAIN = LOWER.copy()
_PLAIN[SPACE] = 0x20
#: Bytes of ASCII that belong to no word.
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_MOVES = np.random.default_rng(20).integers(0, 2, (WALKS, REACH, 256), dtype=np.uint8)

MATCHES = "doc_id long, item_id long, start long, end long, distance long"


def _unspaced(buffer: np.ndarray) -> np.ndarray:
    """Whether a character of a script written without spaces begins at each byte:
    Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese."""
    after = np.append(buffer[1:], np.uint8(0))[:len(buffer)]
    return (((buffer >= 0xE3) & (buffer <= 0xE9)) | ((buffer == 0xE0) & (after >= 0xB8))
            | ((buffer == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F)))
            | ((buffer == 0xEF) & ((after == 0xBD) | (after == 0xBE))) | ((buffer == 0xF0) & (after >= 0xA0)))


def word_borders(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word may begin or end before each byte, and at the buffer's end."""
    gap = _GAP[buffer]
    # Punctuation from U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two = np.flatnonzero((buffer[:-1] == 0xC2) & (buffer[1:] != 0xAA) & (buffer[1:] != 0xB5) & (buffer[1:] != 0xBA))
    three = np.flatnonzero(((buffer[:-2] == 0xE2) | (buffer[:-2] == 0xE3)) & (buffer[1:-1] == 0x80))
    for at, size in ((two, 2), (three, 3)):
        for step in range(size):
            gap[at + step] = True
    single = _unspaced(buffer)
    out = np.ones(len(buffer) + 1, bool)
    out[1:-1] = gap[1:] | gap[:-1] | single[1:]
    # The last byte of an unspaced character also ends a word.
    ends = np.flatnonzero(single)
    out[np.minimum(ends + np.where(buffer[ends] >= 0xF0, 4, 3), len(buffer))] = True
    out[offsets] = True
    out[:-1] &= (buffer & 0xC0) != 0x80
    return out


def walk_starts(buffer: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: those between spaces, and those that follow a border."""
    words = word_borders(buffer, offsets)[:-1] & ~_GAP[buffer]
    words[word_spans(buffer, offsets)[0]] = True
    return np.flatnonzero(words)


def walk_keys(buffer: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the walks from each start, a row of ``SAMPLES`` hashes, the longest
    samples first, and the bytes that each of them read.  ``buffer`` has at least
    ``REACH`` bytes after every start."""
    keys = np.empty((len(starts), SAMPLES), U64)
    read = np.empty((len(starts), SAMPLES), np.uint8)
    for a in range(0, len(starts), BLOCK):
        first = starts[a:a + BLOCK].astype(np.int64)
        for walk in range(WALKS):
            at, sums = first.copy(), np.full(len(first), U64(walk + 1))
            for step in range(REACH):
                emitted = buffer[at]
                sums *= U64(0xD1342543DE82EF95)
                sums += emitted
                if step + 1 in READS:
                    sample = READS.index(step + 1) * WALKS + walk
                    keys[a:a + BLOCK, sample] = mix(sums, sample)
                    read[a:a + BLOCK, sample] = at - first + 1
                at += _MOVES[walk, step][emitted]
    return keys, read


def _walked(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Keys of the walks in some texts, whether each stays within its text, the
    text's number and the start's place in it."""
    buffer, offsets = text_buffer(pa.array(texts, pa.string()))
    starts = walk_starts(buffer, offsets)
    text = np.searchsorted(offsets, starts, side="right") - 1
    keys, read = walk_keys(np.concatenate((buffer, np.zeros(REACH, np.uint8))), starts)
    before = characters(buffer)[1]
    return keys, starts[:, None] + read <= offsets[1:][text][:, None], text, before[starts] - before[offsets[text]]


def with_edits(text: str, edits: int, pick: random.Random) -> str:
    """The text with so many letters replaced, dropped or added at random places."""
    chars = list(text)
    for at in pick.sample(range(len(chars)), edits):
        kind, letter = pick.randrange(3), pick.choice(ascii_lowercase)
        chars[at] = (letter, "", chars[at] + letter)[kind]
    return "".join(chars)


def samples_needed(texts: list[str]) -> int:
    """Under how many samples texts like these must be listed for ``RECALL``."""
    pick = random.Random(len(texts))
    texts = pick.sample(texts, min(len(texts), TRIAL_ITEMS))
    copies = [with_edits(text, int(MOST_EDITS * len(text)), pick) for text in texts for _ in range(TRIAL_COPIES)]
    keys, inside, text, _ = _walked(texts)
    others, _, copy, _ = _walked(copies)
    found = np.zeros(len(copies), bool)
    for sample in range(SAMPLES):
        listed = mix(keys[inside[:, sample], sample]) + text[inside[:, sample]].astype(U64)
        found[copy[np.isin(mix(others[:, sample]) + (copy // TRIAL_COPIES).astype(U64), listed)]] = True
        if found.mean() >= RECALL:
            return sample + 1
    return SAMPLES


def characters(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each character (those beyond ASCII share 128 of them), and the
    number of characters that begin before each byte, and in all."""
    leads = (buffer & 0xC0) != 0x80
    before = np.concatenate(([0], np.cumsum(leads)))
    at = np.flatnonzero(leads)
    codes = buffer[at]
    wide = at[codes >= 0x80]
    mixed, inside = buffer[wide] * np.uint8(31), np.ones(len(wide), bool)
    for step in (1, 2, 3):
        byte = buffer[np.minimum(wide + step, len(buffer) - 1)]
        inside &= (byte & 0xC0) == 0x80
        mixed = np.where(inside, mixed * np.uint8(37) + byte, mixed)
    codes[codes >= 0x80] = mixed | 0x80
    return codes, before


def block_distances(patterns: np.ndarray, sizes: np.ndarray, own: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The least edit distance between row ``own[i]`` of ``patterns`` (its first
    ``sizes`` codes) and any part of column i of ``windows``."""
    masks = np.zeros((len(patterns), 256), U64)
    row = np.arange(len(patterns))
    for bit in range(BITS):
        held = bit < sizes
        masks[row[held], patterns[held, bit]] |= U64(1 << bit)
    masks, base, top = masks.reshape(-1), own * 256, (sizes[own] - 1).astype(U64)
    up, down, one = np.full(len(own), ~U64(0)), np.zeros(len(own), U64), U64(1)
    distance = sizes[own].astype(np.int64)
    best = distance.copy()
    for codes in windows:
        match = masks[base + codes]
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up), up & diagonal
        distance += (right >> top & one).view(np.int64)
        distance -= (left >> top & one).view(np.int64)
        right, left = right << one, left << one
        up, down = left | ~(diagonal | right), right & diagonal
        np.minimum(best, distance, out=best)
    return best


class PassageIndex:
    """Hashes of the walks from every word of some items, and their trigrams."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        texts = [text for _, text in items]
        data = [np.frombuffer(text.encode(), np.uint8) for text in texts]
        self.codes, before = characters(np.concatenate((*data, np.zeros(BITS, np.uint8))))
        ends = np.cumsum([len(x) for x in data])
        self.first = before[ends - [len(x) for x in data]]
        self.size = before[ends] - self.first
        self.most = (self.size * MOST_EDITS).astype(np.int64)
        alike = (np.log2(self.size) * 4).astype(int)  # lengths within a fifth of each other
        needed = np.zeros(len(items), int)
        for length in np.unique(alike):
            needed[alike == length] = samples_needed([texts[i] for i in np.flatnonzero(alike == length)])
        keys, inside, item, shift = _walked(texts)
        start, sample = np.nonzero(inside & (np.arange(SAMPLES) < needed[item][:, None]))
        keys = keys[start, sample]
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.shift = keys[order], item[start][order], shift[start][order]
        self.used = needed.max()
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.keys >> U64(42)] = True

    def candidates(self, buffer: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items, the matched words' places in the buffer, and how many characters
        into the item those words stand."""
        keys = walk_keys(buffer, starts)[0][:, :self.used]
        place, sample = np.nonzero(self.seen[keys >> U64(42)])
        keys = keys[place, sample]
        low = np.searchsorted(self.keys, keys)
        count = np.searchsorted(self.keys, keys, side="right") - low
        entry = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
        return self.item[entry], starts[np.repeat(place, count)], self.shift[entry]

    def plausible(self, codes: np.ndarray, item: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Whether the blocks of each item, which would begin at character ``begin``,
        do not already need more edits than the item may have."""
        spent = np.zeros(len(item), np.int64)
        left = np.argsort(self.size[item], kind="stable")
        place = 0
        while len(left):
            left = left[(self.size[item[left]] >= place + BITS) | (place == 0)]
            for a in range(0, len(left), TOGETHER):
                part = left[a:a + TOGETHER]
                items, own = np.unique(item[part], return_inverse=True)
                slack = self.most[item[part]] + 1
                width = int((2 * slack).max()) + BITS
                at = begin[part] + place - slack + np.arange(width)[:, None]
                spent[part] += block_distances(
                    self.codes[self.first[items][:, None] + place + np.arange(BITS)],
                    np.minimum(self.size[items], BITS), own, codes[np.clip(at, 0, len(codes) - 1)])
            left = left[spent[left] <= self.most[item[left]]]
            place += BITS
        return spent <= self.most[item]


def edit_distance_within(item: str, window: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``window``, and
    where that part ends (bit-parallel dynamic programming)."""
    size = len(item)
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    every, top = (1 << size) - 1, 1 << size - 1
    up, down, distance = every, 0, size
    best, end = size, 0
    for place, char in enumerate(window, 1):
        match = masks.get(char, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = right << 1 & every, left << 1 & every
        up, down = left | ~(diagonal | right) & every, right & diagonal
        if distance < best:
            best, end = distance, place
    return best, end


def locate(item: str, window: str) -> tuple[int, int, int] | None:
    """``(start, end, distance)`` of the item's best match in the window, or None
    if it needs more than ``MOST_EDITS``."""
    at = window.find(item)
    if at >= 0:
        return at, at + len(item), 0
    distance, end = edit_distance_within(item, window)
    if distance > MOST_EDITS * len(item):
        return None
    _, back = edit_distance_within(item[::-1], window[:end][::-1])
    return end - back, end, distance


class ShortIndex:
    """Hashes of whole items that are too short for a search with edits."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items: dict[bytes, list[int]] = {}
        for item_id, text in items:
            self.items.setdefault(text.encode(), []).append(item_id)
        self.keys: dict[int, np.ndarray] = {}
        for size in sorted({len(text) for text in self.items}):
            data = np.frombuffer(b"".join(x for x in self.items if len(x) == size), np.uint8)
            hashes = np.zeros(len(data) // size, U64)
            for step in range(size):
                hashes = mix(hashes + data[step::size])
            self.keys[size] = np.sort(hashes)

    def matches(self, buffer: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, start and end in bytes of every exact copy between word borders."""
        if not self.keys:
            return
        borders = word_borders(buffer, offsets)
        at = np.flatnonzero(borders[:-1] & (buffer != 0x20))
        end = offsets[np.searchsorted(offsets, at, side="right")]
        hashes = np.zeros(len(at), U64)
        for size in range(1, max(self.keys) + 1):
            inside = at + size <= end
            at, end, hashes = at[inside], end[inside], hashes[inside]
            hashes = mix(hashes + buffer[at + size - 1])
            if size in self.keys:
                keys = self.keys[size]
                hit = (keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes) & borders[at + size]
                for start in at[hit].tolist():
                    for item_id in self.items.get(buffer[start:start + size].tobytes(), ()):
                        yield item_id, start, start + size


def _tries(index: PassageIndex, buffer: np.ndarray, offsets: np.ndarray, codes: np.ndarray,
           before: np.ndarray) -> list[list[int]]:
    """Item, document and the character where the item would begin, for all
    candidates that the lower bound leaves, in rising order."""
    item, matched, shift = index.candidates(buffer, walk_starts(buffer[:offsets[-1]], offsets))
    # The matched word names the document; the item may have lost what stood before it.
    text = np.searchsorted(offsets, matched, side="right") - 1
    begin = np.maximum(before[matched] - shift, before[offsets[text]])
    tries = np.unique(np.stack((item, text, begin), axis=1), axis=0)
    return tries[index.plausible(codes, tries[:, 0], tries[:, 2])].tolist()


def passages_in(texts: pa.Array, index: PassageIndex | None, short: ShortIndex) -> list[tuple[int, ...]]:
    """Text's number, item, start, end and distance of every match, in order."""
    raw, offsets = text_buffer(texts)
    buffer = np.concatenate((_PLAIN[raw], np.zeros(REACH, np.uint8)))
    found = set()
    done: dict[tuple[int, int], int] = {}
    codes, before = characters(buffer)
    edges = before[offsets]
    for item_id, a, b in short.matches(buffer[:len(raw)], offsets):
        own = int(np.searchsorted(offsets, a, side="right")) - 1
        found.add((own, item_id, int(before[a] - edges[own]), int(before[b] - edges[own]), 0))
    for which, own, where in (_tries(index, buffer, offsets, codes, before) if index else ()):
        if where <= done.get((which, own), -1):
            continue
        item_id, passage = index.items[which]
        # Twice the slack, so that the window also serves the candidates close to this one.
        size, slack = len(passage), int(index.most[which]) + 1
        low = max(int(edges[own]), where - 2 * slack)
        high = min(int(edges[own + 1]), where + size + 2 * slack)
        a, b = np.searchsorted(before, (low + 1, high + 1)) - 1
        place = locate(passage, buffer[a:b].tobytes().decode())
        done[which, own] = where + (size if place else slack)
        if place:
            start = low - int(edges[own])
            found.add((own, item_id, start + place[0], start + place[1], place[2]))
    return sorted(found, key=str)


def _search(index: PassageIndex | None, short: ShortIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = passages_in(batch["text"], index, short)
            own = batch["doc_id"].take(pa.array([row[0] for row in found], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [own, *(pa.array([row[i] for row in found], pa.int64()) for i in range(1, 5))],
                ["doc_id", "item_id", "start", "end", "distance"])
    return search


def _drop(index: PassageIndex | None, short: ShortIndex):
    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            clean = np.ones(batch.num_rows, bool)
            clean[[row[0] for row in passages_in(batch["text"], index, short)]] = False
            yield batch.filter(pa.array(clean))
    return drop


def _indexes(benchmark: DataFrame, least: int = 1) -> Iterator[tuple[PassageIndex | None, ShortIndex]]:
    """The benchmark's items of at least ``least`` bytes, in blocks of bounded size."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.trim("text").alias("text")).where(
        F.octet_length("text") >= least).distinct()
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES)
    for number in range(passes):
        block = [(r.item_id, _PLAIN[np.frombuffer(r.text.encode(), np.uint8)].tobytes().decode())
                 for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()]
        if block:
            long = [x for x in block if len(x[1].encode()) >= LEAST_BYTES]
            yield PassageIndex(long) if long else None, ShortIndex([x for x in block if len(x[1].encode()) < LEAST_BYTES])


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark's items in the documents' whole texts.

    Takes documents (``doc_id``, ``text``) and items (``item_id``, ``text``) and
    returns a row per match: ``doc_id``, ``item_id``, ``start`` and ``end`` (in
    characters) and ``distance`` (edits, at most a fifth of the item's length).
    ASCII case and the kind of white space do not count.  Null texts match
    nothing.  Items under ``LEAST_BYTES`` bytes are found where they stand unedited
    between word borders.
    """
    found = ready(docs).createDataFrame([], MATCHES)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for index in _indexes(benchmark):
        found = found.union(docs.mapInArrow(_search(*index), MATCHES))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item of the benchmark, unchanged.

    Each row is judged by its own text, so missing and repeated ids don't matter.
    Items under ``TELLING_BYTES`` bytes are answers and names that documents hold for
    reasons of their own, and remove nothing.
    """
    ready(docs)
    schema = docs.schema
    for index in _indexes(benchmark, TELLING_BYTES):
        docs = docs.mapInArrow(_drop(*index), schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that occurs in a document."""
    return find_passages(documents_of(spark, folder), documents_of(spark, folder, "benchmark"))
