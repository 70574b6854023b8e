"""Where two tokenizers cut the same text, and which of their tokens go together.

1. Texts are cut at spaces where both tokenizers start a new token, whatever stands
   around them, and each distinct stretch is encoded once for many texts.
2. The first tokenizer's character offsets and the second one's spans are coarse cuts.
   Where several tokens share a character, as parts of a multi-byte character and
   byte-fallback tokens do, the tokens' own bytes say where each one ends.
3. Tokens of both that end at the same byte are linked.  Each batch of documents lists
   its distinct links once; Spark counts them over all documents and hands each batch
   the counts of its own links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logtide.llm.shared import documents_of, ready, slices, work_table

#: Bytes of text whose links are listed together.
BUNDLE_BYTES = 4 << 20
#: A space at which both tokenizers start a new token: no token of either holds a
#: space after another character, and white space before it stays apart.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "bundle long, links array<int>, pairs array<long>, times array<long>")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")


def byte_level_table() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters are themselves, the others follow from U+0100 on."""
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def refined_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends.

    ``starts`` and ``ends`` are the tokens' coarse spans in bytes and ``sizes`` the
    lengths of their own bytes.  A span's end holds if it lies beyond the span before
    and the next one starts there or later; the tokens between such cuts are measured
    by their bytes.
    """
    after = np.append(starts[1:], ends[-1:])
    holds = (after >= ends) & (ends > np.append(0, ends[:-1]))
    last = np.maximum.accumulate(np.where(holds, np.arange(1, len(ends) + 1), 0))
    cut, own = np.append(0, ends), np.append(0, np.cumsum(sizes))
    return cut[last] + own[1:] - own[last]


class SpanAligner:
    """Aligned tokens of stretches of text; frequent stretches are remembered."""

    def __init__(self, byte_level: str, pieces: str, most: int = 1 << 18):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces)
        table = byte_level_table()
        names = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.a_bytes = [bytes(map(table.get, x)) if all(c in table for c in x) else x.encode() for x in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in t]) for t in (self.a_bytes, self.b_bytes))
        self.most = most
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.sizes, self.uses = np.zeros((0, 2), np.int64), np.zeros(0, np.int64)
        self.pool, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def numbers(self, stretches: list[str]) -> np.ndarray:
        """The place of each stretch in ``groups``, ``sizes`` and ``links_of``, until the next call."""
        if len(self.known) > self.most:
            self._keep_frequent()
        new = list(set(stretches).difference(self.known))
        if new:
            self._learn(new)
        found = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
        self.uses += np.bincount(found, minlength=len(self.uses))
        return found

    def links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of the given stretches in order, and how many each has."""
        count = self.ends[numbers + 1] - self.ends[numbers]
        before = np.cumsum(count) - count
        return self.pool[np.arange(count.sum()) + np.repeat(self.ends[numbers] - before, count)], count

    def _keep_frequent(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.most // 2])
        links, count = self.links_of(kept)
        stretches = list(self.known)
        self.known = {stretches[i]: n for n, i in enumerate(kept.tolist())}
        self.groups = [self.groups[i] for i in kept.tolist()]
        self.sizes, self.uses = self.sizes[kept], self.uses[kept] // 2
        self.pool, self.ends = links, np.append(0, np.cumsum(count))

    def _learn(self, stretches: list[str]) -> None:
        # Joined by spaces, plain stretches keep their tokens; others are encoded alone.
        plain = [x for x in stretches if x and not x[0].isspace() and not x[-1].isspace()]
        odd = [[x] for x in set(stretches).difference(plain)]
        found = []
        for group in chain((plain[i:i + 512] for i in range(0, len(plain), 512)), odd):
            found += self._align(group)
        self.known.update(zip((x[0] for x in found), range(len(self.known), len(self.known) + len(found))))
        self.groups += [x[1] for x in found]
        self.sizes = np.concatenate((self.sizes, np.array([x[2] for x in found]).reshape(-1, 2)))
        self.uses = np.append(self.uses, np.zeros(len(found), np.int64))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x[3]) for x in found]))
        self.pool = np.concatenate([self.pool, *(x[3] for x in found)])

    def _align(self, group: list[str]) -> list[tuple]:
        text = " " + " ".join(group)
        data = text.encode()
        first = self.a.encode(text, add_special_tokens=False)
        second = self.b.encode(text[1:], return_type="proto").pieces
        a, b = np.array(first.ids), np.array([x.id for x in second])
        same = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == data == b"".join(
            map(self.b_bytes.__getitem__, b.tolist()))
        if not same:
            if len(group) > 1:
                return [found for x in group for found in self._align([x])]
            return [(group[0], None, (0, 0), np.zeros(0, np.int64))]
        # Character offsets as byte offsets; pieces don't count the space put before the text.
        at = np.arange(len(text) + 1)
        if len(data) != len(text):
            at = np.append(np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80), len(data))
        spans = at[np.array(first.offsets)]
        a_ends = refined_ends(spans[:, 0], spans[:, 1], self.a_sizes[a])
        b_ends = refined_ends(np.array([x.begin for x in second]) + 1, np.array([x.end for x in second]) + 1,
                              self.b_sizes[b])
        cuts, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = (a[a_last].astype(np.int64) << 32) + b[b_last]
        names = [list(map(str, ids.tolist())) for ids in (a, b)]
        groups, i, j = [], 0, 0
        for p, q in zip((a_last + 1).tolist(), (b_last + 1).tolist()):
            groups.append(f"{','.join(names[0][i:p])}|{','.join(names[1][j:q])}")
            i, j = p, q
        sizes = np.array([len(x.encode()) + 1 for x in group])
        stops = np.searchsorted(cuts, np.cumsum(sizes)) + 1
        out, start, i, j = [], 0, 0, 0
        for stretch, stop in zip(group, stops.tolist()):
            p, q = int(a_last[stop - 1]) + 1, int(b_last[stop - 1]) + 1
            out.append((stretch, ";".join(groups[start:stop]), (p - i, q - j), links[start:stop]))
            start, i, j = stop, p, q
        return out


@lru_cache(maxsize=1)
def aligner_for(byte_level: str, pieces: str) -> SpanAligner:
    """One aligner for all tasks that a Python worker runs, so that it keeps its stretches."""
    return SpanAligner(byte_level, pieces)


def _align(byte_level: str, pieces: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(byte_level, pieces)
        for number, batch in enumerate(slices(batches, most=BUNDLE_BYTES)):
            texts = [CUT.split(x) if x else [] for x in batch["text"].to_pylist()]
            found = aligner.numbers(list(chain.from_iterable(texts)))
            firsts = np.append(0, np.cumsum([len(x) for x in texts]))
            del texts
            digests, valid = [], np.ones(len(found), bool)
            for a, b in zip(firsts[:-1], firsts[1:]):
                groups = [aligner.groups[i] for i in found[a:b].tolist()]
                if None in groups:
                    valid[a:b] = False
                    groups = []
                digests.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            totals = np.zeros((len(found) + 1, 3), np.int64)
            links, count = aligner.links_of(found)
            links = links[np.repeat(valid, count)]
            totals[1:] = np.cumsum(np.column_stack((aligner.sizes[found], count)) * valid[:, None], axis=0)
            totals = totals[firsts]
            n_a, n_b, n_links = (pa.array(x) for x in np.diff(totals, axis=0).T)
            pairs, own, times = np.unique(links, return_inverse=True, return_counts=True)
            # The batch's first row lists its distinct links for all its rows.
            listed = np.append(0, np.full(len(batch), len(pairs))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], n_a, n_b, n_links, n_links, pa.array(digests),
                 pa.array(np.full(len(batch), (TaskContext.get().partitionId() << 32) + number)),
                 pa.ListArray.from_arrays(pa.array(totals[:, 2].astype(np.int32)), pa.array(own.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(listed), pa.array(pairs)),
                 pa.ListArray.from_arrays(pa.array(listed), pa.array(times))],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "bundle", "links", "pairs", "times"])
    return align


def _score(docs: pa.Table, counted: pa.Table) -> pa.Table:
    """Sum up the counts of each document's links."""
    number = counted["number"].to_numpy()
    values = np.zeros((len(number), 2), np.int64)
    values[number, 0], values[number, 1] = counted["n"].to_numpy(), counted["best"].to_numpy()
    links = docs["links"].combine_chunks()
    sums = np.zeros((len(links.flatten()) + 1, 2), np.int64)
    sums[1:] = np.cumsum(values[links.flatten().to_numpy()], axis=0)
    sums = np.diff(sums[np.append(0, np.cumsum(links.value_lengths().to_numpy()))], axis=0)
    columns = {name: docs[name] for name in docs.column_names if name in SCORED}
    columns |= {"count_sum": pa.array(sums[:, 0]), "n_best": pa.array(sums[:, 1])}
    return pa.table({part.split()[0]: columns[part.split()[0]] for part in SCORED.split(", ")})


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align the tokens of a byte-level and a sentencepiece tokenizer in every text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Both encode the text
    behind one space, without special tokens.  Returns a row per document: ``n_a`` and
    ``n_b`` (tokens), ``n_groups`` (stretches between common cuts), ``n_links`` (pairs
    of tokens that end together), ``n_best`` (links that are the most frequent ones of
    their second token, ties included), ``count_sum`` (over links, how often the pair is
    linked in all documents) and ``groups_sha256`` (of ``a1,a2|b1;a3|b2``).

    Null and empty texts, and texts that a tokenizer doesn't give back byte for byte,
    have no tokens: their figures are 0 and the digest is empty.  Repeated rows and rows
    without an id count like others.  Both files must be readable on every executor.
    """
    ready(docs)
    aligned = work_table(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _align(byte_level, pieces), ALIGNED), "aligned-tokens")
    listed = aligned.where(F.size("pairs") > 0).select("bundle", F.posexplode(F.arrays_zip("pairs", "times")).alias(
        "number", "link")).select("bundle", "number", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    counts = listed.groupBy("pair").agg(F.sum("times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    counts = work_table(counts.withColumn("best", (F.col("n") == most).cast("long")), "token-links")
    counted = listed.select("bundle", "number", "pair").join(counts, "pair").select(
        F.col("bundle").alias("owner"), "number", "n", "best")
    return (aligned.drop("pairs", "times").groupBy("bundle").cogroup(counted.groupBy("owner"))
            .applyInArrow(_score, SCORED))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents aligned with two tokenizers of the folder ``TOKENIZER_DIR`` names."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents_of(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"),
                        os.path.join(tokenizers, "piece_bpe_32k.model"))
