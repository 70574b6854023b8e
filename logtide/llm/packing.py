"""Pack tokenised documents into fixed windows at a steady mixture of sources.

Every text becomes chunks of token ids, each with its source's running token
position over the whole corpus.  The positions of a source are cut into as many
equal lanes as there are, so each lane holds every source at its share of the
corpus.  What a lane has too much or too little of a source, less than a chunk,
the next one makes up.

Within a lane, deficit round-robin fills each window: a source earns credit in
proportion to its share and sends as many tokens as it has credit for; what is left
over carries to the next window.  All sources last until the lane's end, whose
partial window is cut into powers of two, so no token of padding is needed.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.llm.shared import documents_of, ready, slices, work_table
from logtide.llm.words import span_hashes, text_buffer

WINDOW = 2048
#: Tokens of a document that move together from the tokenizer to a lane.
CHUNK = 2048
#: Tokens in one lane, on average: what one task holds at a time.
LANE_TOKENS = 1 << 21
#: A source with less credit than this waits, so that small ones aren't cut to crumbs.
LEAST_PIECE = 32
#: Positions (one a source and task) that are handed to every task; more are joined.
MOST_BROADCAST = 100_000
END_OF_DOCUMENT = 1

#: Bytes after a space before which the tokenizer always starts a new piece:
#: visible ASCII but "<" (special tokens) and letters from U+00C0 to U+07FF.
_CUT = np.zeros(256, bool)
_CUT[0x21:0x7F] = True
_CUT[0xC3:0xE0] = True
_CUT[ord("<")] = False
_LETTER, _PUNCTUATION = np.zeros(256, bool), np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;=?@[\\]^_`{}~")] = True  # none that special tokens hold

CHUNKS = "doc_id long, source string, start long, length long, doc_tokens long, ids binary, task long, place long"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, source string")


class TextEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    A byte-level BPE tokenizer always starts a new piece at a space that precedes a
    visible character, and at a punctuation mark after a letter, so texts are cut
    there and the parts' ids put together.
    """

    def __init__(self, path: str, most_words: int = 1 << 19):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.stored = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.most_words = most_words
        self.known: dict[int, int] = {}
        self.uses = np.zeros(0, np.int64)
        self.pool, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _ids_of(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given words end to end, and where each begins, with the total last."""
        first = self.ends[entries]
        size = self.ends[entries + 1] - first
        total = np.concatenate(([0], np.cumsum(size)))
        return self.pool[np.arange(total[-1]) + np.repeat(first - total[:-1], size)], total

    def _keep_frequent(self) -> None:
        """Forget the words used least, so that rare ones don't push out the others."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.most_words // 2])
        keys = np.fromiter(self.known, np.uint64, len(self.known))[kept]
        self.pool, self.ends = self._ids_of(kept)
        self.uses = self.uses[kept] // 2
        self.known = dict(zip(keys.tolist(), range(len(kept))))

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        ids: list[list[int]] = []
        for start in range(0, len(words), 4096):
            ids += [found.ids for found in self.tokenizer.encode_batch_fast(
                words[start:start + 4096], add_special_tokens=False)]
        self.known.update(zip(hashes, range(len(self.known), len(self.known) + len(ids))))
        ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)))
        self.ends = np.concatenate((self.ends, ends))
        self.pool = np.concatenate((self.pool, np.fromiter(chain.from_iterable(ids), np.uint32)))
        self.uses = np.append(self.uses, np.zeros(len(ids), np.int64))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids end to end, and each text's first."""
        buffer, offsets = text_buffer(column)
        if not len(buffer):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        begins = np.zeros(len(buffer), bool)
        begins[:-1] = (buffer[:-1] == 0x20) & _CUT[buffer[1:]]
        begins[1:] |= _LETTER[buffer[:-1]] & _PUNCTUATION[buffer[1:]]
        begins[offsets[:-1][offsets[:-1] < len(buffer)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(buffer))
        hashes, sample, word = np.unique(span_hashes(buffer, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > self.most_words:
            self._keep_frequent()
        keys = hashes.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            data = memoryview(buffer)
            self._learn([keys[i] for i in new], [str(data[a:b], "utf-8") for a, b in zip(
                starts[sample[new]].tolist(), ends[sample[new]].tolist())])
        own = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
        self.uses[own] += 1
        ids, total = self._ids_of(own[word])
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder_for(path: str) -> TextEncoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps its words."""
    return TextEncoder(path)


def _tokenizer(path: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = encoder_for(path), TaskContext.get().partitionId()
        sent: Counter = Counter()
        for batch in slices(batches):
            tokens, firsts = encoder.encode(batch["text"])
            tokens = np.insert(tokens, firsts[1:], END_OF_DOCUMENT).astype(encoder.stored)
            firsts = firsts + np.arange(len(firsts))
            sizes = np.diff(firsts)
            chunks = -(-sizes // CHUNK)
            doc = np.repeat(np.arange(len(sizes)), chunks)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)) * CHUNK
            length = np.minimum(CHUNK, sizes[doc] - start)
            source, places = batch["source"].take(pa.array(doc)), []
            for name, size in zip(source.to_pylist(), length.tolist()):
                places.append(sent[name])
                sent[name] += size
            width, edges = tokens.itemsize, np.append(firsts[doc] + start, len(tokens))
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc), [
                None, pa.py_buffer((edges * width).astype(np.int64)), pa.py_buffer(tokens)])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(doc)), source, pa.array(start), pa.array(length), pa.array(sizes[doc]),
                 ids.cast(pa.binary()), pa.array(np.full(len(doc), task)), pa.array(places, pa.int64())],
                [field.split()[0] for field in CHUNKS.split(", ")])
    return tokenize


def fill_windows(supply: np.ndarray, windows: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deficit round-robin: which window takes how many tokens from which source.

    ``supply`` holds each source's tokens; ``windows`` are sizes that use them up.
    Returns the window, source and number of tokens of every contribution, in order.
    """
    share, left, credit = supply / supply.sum(), supply.astype(np.int64), np.zeros(len(supply))
    taken = np.zeros((len(windows), len(supply)), np.int64)
    for sent, size in zip(taken, windows):
        credit += share * size
        order = np.argsort(-credit, kind="stable")
        due = np.minimum(np.where(credit >= LEAST_PIECE, credit, 0).astype(np.int64), left)[order]
        due = np.clip(size - (np.cumsum(due) - due), 0, due)
        # Room that whole tokens or waiting sources leave goes to those owed most.
        spare = left[order] - due
        first = np.argsort(due - credit[order], kind="stable")
        due[first] += np.clip(size - due.sum() - (np.cumsum(spare[first]) - spare[first]), 0, spare[first])
        sent[order] = due
        left -= sent
        credit -= sent
    window, source = np.nonzero(taken)
    return window, source, taken[window, source]


def _pack(lane: int, chunks: pa.Table) -> pa.Table:
    """The pieces of one lane; ``chunks`` are sorted by source and position."""
    length, start = chunks["length"].to_numpy(), chunks["start"].to_numpy()
    names = chunks["source"].combine_chunks().dictionary_encode()
    supply = np.bincount(names.indices.to_numpy(), length).astype(np.int64)
    total = int(supply.sum())
    windows = [WINDOW] * (total // WINDOW) + [1 << bit for bit in range(10, -1, -1) if total % WINDOW >> bit & 1]
    sequence, source, size = fill_windows(supply, windows)

    # Each contribution is a range of its source's tokens, which lie end to end.
    by_source = np.argsort(source, kind="stable")
    begin = np.empty(len(size), np.int64)
    begin[by_source] = np.cumsum(size[by_source]) - size[by_source]
    edges = np.concatenate(([0], np.cumsum(length)))
    low = np.searchsorted(edges, begin, side="right") - 1
    count = np.searchsorted(edges, begin + size, side="left") - low
    own = np.repeat(np.arange(len(size)), count)
    chunk = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + low[own]
    first = np.maximum(begin[own], edges[chunk])
    piece = np.minimum((begin + size)[own], edges[chunk + 1]) - first
    place, sequence = start[chunk] + first - edges[chunk], sequence[own]
    # A chunk that continues the one before, in the same window, makes one piece with it.
    fresh = np.ones(len(own), bool)
    fresh[1:] = (sequence[1:] != sequence[:-1]) | (first[1:] != first[:-1] + piece[:-1]) | (place[1:] == 0) | (
        place[1:] != place[:-1] + piece[:-1])
    keep = np.flatnonzero(fresh)
    piece = np.add.reduceat(piece, keep)
    chunk, first, place, sequence = chunk[keep], first[keep], place[keep], sequence[keep]

    raw = memoryview(b"".join(
        np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes()
        for ids, n in zip(chunks["ids"].to_pylist(), length.tolist())))
    crc = [zlib.crc32(raw[4 * a:4 * (a + n)]) for a, n in zip(first.tolist(), piece.tolist())]
    offset = np.cumsum(piece) - piece - (np.cumsum(windows) - windows)[sequence]
    owner = chunks.select(["doc_id", "doc_tokens", "source"]).take(pa.array(chunk))
    return pa.table({
        "doc_id": owner["doc_id"], "start": place, "length": piece, "ids_crc32": pa.array(crc, pa.int64()),
        "doc_tokens": owner["doc_tokens"], "sequence_id": (lane << 32) + sequence, "offset": offset,
        "source": owner["source"]})


def _pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lane, held = None, []
    for batch in batches:
        lanes = batch["lane"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(lanes)) + 1).tolist(), len(lanes)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and lanes[a] != lane:
                yield from _pack(lane, pa.Table.from_batches(held)).to_batches()
                held = []
            lane = int(lanes[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield from _pack(lane, pa.Table.from_batches(held)).to_batches()


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``WINDOW`` tokens.

    Takes ``doc_id``, ``text`` and ``source`` and returns one row per piece:
    ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (in the sequence, gapless from 0) and ``source``.
    Each document ends with token 1; a null or empty text is that token alone.
    A null source is a source of its own, named by the empty text.  Repeated rows
    and rows without an id are packed as often as they occur.  All sequences are
    full but for the last ones of a lane, whose lengths are powers of two.
    ``tokenizer_path`` must be readable on every executor.
    """
    ready(docs)
    chunks = work_table(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("source", F.lit("")).alias("source")).mapInArrow(
            _tokenizer(tokenizer_path), CHUNKS), "packing-chunks")
    supply = work_table(chunks.groupBy("source", "task").agg(F.sum("length").alias("tokens")), "packing-supply")
    tokens, parts = supply.agg(F.sum("tokens"), F.count("*")).first()
    lanes = -(-(tokens or 0) // LANE_TOKENS) or 1

    whole = Window.partitionBy("source")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    positions = supply.select("source", "task", F.sum("tokens").over(whole).alias("of"),
                              F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    # A key of the join is one source in one task's output, so none is hot.
    placed = chunks.join(F.broadcast(positions) if parts <= MOST_BROADCAST else positions, ["source", "task"])
    position = F.col("before") + F.col("place")
    lane = F.least(F.floor(position / F.col("of") * lanes), F.lit(lanes - 1)).cast("long")
    return placed.select(
        lane.alias("lane"), position.alias("position"), "doc_id", "source", "start", "length", "doc_tokens", "ids"
    ).repartition("lane").sortWithinPartitions("lane", "source", "position").mapInArrow(_pack_lanes, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the tokenizer in the folder ``TOKENIZER_DIR`` names."""
    return pack_documents(documents_of(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
