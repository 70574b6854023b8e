"""Secrets in texts: known patterns, and a battery of randomness tests.

Three patterns (assignments to names such as ``password``, access keys, long
hexadecimal runs) are always reported.  Every other long run of key characters
is a candidate.  Its encoding is inferred from its characters, and three tests
ask whether ordinary writing in that encoding could look like it:

* uniformity: the chi-squared statistic of its characters is lower than the
  skewed letters of words allow;
* runs: it changes between digits, capitals and small letters too often;
* serial correlation: vowels and consonants do not alternate as in words.

The tests combine into one p-value.  Candidates of similar length form a class,
and in each class the Benjamini-Hochberg rule, over all documents, sets the
p-value up to which at most ``FALSE_SHARE`` of the reports are expected false.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.shared import documents_of, ready, slices

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "random")

#: Encodings in order of inference: letters and digits used, their number, and the
#: mean shares of equal pairs and equal triples among those of ordinary strings.
ENCODINGS = (
    ("hexadecimal", re.compile(rb"[0-9a-f]+|[0-9A-F]+"), 16, 0.14, 0.024),
    ("base32", re.compile(rb"[A-Z2-7]+"), 32, 0.07, 0.007),
    ("one case", re.compile(rb"[a-z0-9]+|[A-Z0-9]+"), 36, 0.065, 0.0065),
    ("base64", re.compile(rb"[A-Za-z0-9]+"), 62, 0.055, 0.005),
)
#: How often neighbours in ordinary strings differ in character class, and how often
#: vowels and consonants alternate in them.
CLASS_CHANGE, ALTERNATION = 0.08, 0.6
#: A universally unique identifier names a thing and guards nothing.
IDENTIFIER = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![0-9A-Za-z])")
#: Fewer neighbouring characters than this tell nothing.
LEAST_PAIRS = 12
FALSE_SHARE = 0.01
#: p-values are counted in steps of a tenth of a power of ten, up to 40 powers.
STEPS, MOST_STEPS = 10, 400

_CLASS = np.full(256, 3)
_CLASS[ord("0"):ord("9") + 1], _CLASS[65:91], _CLASS[97:123] = 0, 1, 2
_VOWEL = np.zeros(256, bool)
_VOWEL[list(b"aeiouyAEIOUY")] = True


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of all pattern matches, in order."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _score(value: float, mean: float, variance: float) -> float:
    return (value - mean) / math.sqrt(max(variance, 1e-9))


def randomness(value: str) -> float:
    """Minus the decimal logarithm of the p-value that ordinary writing looks as
    random as ``value``.

    Links, paths and names are words and numbers joined by hyphens, slashes and
    the like, so these marks don't count and the characters beside them are no
    neighbours.  Nor does a capital that begins a word change the class.
    """
    codes = np.frombuffer(IDENTIFIER.sub("-", value).encode("ascii"), np.uint8)
    kinds = _CLASS[codes]
    inside = codes[kinds < 3]
    size = len(inside)
    near = (kinds[1:] < 3) & (kinds[:-1] < 3)
    pairs = int(near.sum())
    if pairs < LEAST_PAIRS:
        return 0.0
    _, _, letters, equal, triple = next(x for x in ENCODINGS if x[1].fullmatch(inside.tobytes()))
    # Chi-squared against a uniform alphabet, and what ordinary skew makes of it.
    chi = letters / size * sum(n * n for n in Counter(inside.tolist()).values()) - size
    usual = letters * (1 + (size - 1) * equal) - size
    spread = letters * letters * (size - 1) / size * (2 * equal * (1 - equal) + 4 * (size - 2) * (triple - equal * equal))
    uniform = _score(-chi, -usual, spread)
    changes = near & (kinds[1:] != kinds[:-1]) & ~((kinds[:-1] == 1) & (kinds[1:] == 2))
    runs = _score(np.count_nonzero(changes), pairs * CLASS_CHANGE, pairs * CLASS_CHANGE * (1 - CLASS_CHANGE))
    both = near & (kinds[1:] > 0) & (kinds[:-1] > 0)
    pairs = int(both.sum())
    vowel = _VOWEL[codes]
    serial = 0.0 if not pairs else _score(-np.count_nonzero((vowel[1:] != vowel[:-1]) & both), -pairs * ALTERNATION,
                                          pairs * ALTERNATION * (1 - ALTERNATION))
    z = (uniform + runs + serial) / math.sqrt(3)
    if z > 25:  # beyond what a double holds
        return MOST_STEPS / STEPS
    return max(0.0, -math.log10(math.erfc(z / math.sqrt(2)) / 2))


def length_class(size: int) -> int:
    """Classes of lengths that double: 20 to 39, 40 to 79 and so on."""
    return int(math.log2(size / 20))


def candidates(text: str, known: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, float]]:
    """``(start, end, evidence)`` of runs that no known span touches."""
    at = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(known) and known[at][2] <= start:
            at += 1
        if not any(a < end and b > start for a, _, b in known[at:at + 3]):
            yield start, end, randomness(match.group())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter = Counter()
    for batch in slices(batches):
        for text in batch["text"].to_pylist():
            if text:
                for start, end, evidence in candidates(text, base_spans(text)):
                    found[length_class(end - start), min(int(evidence * STEPS), MOST_STEPS)] += 1
    rows = [(*key, n) for key, n in found.items()]
    yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(3)],
                                     ["size", "step", "n"])


def thresholds(docs: DataFrame) -> dict[int, float]:
    """The least evidence to report, by length class, from all documents."""
    ready(docs)
    counts = docs.select("text").mapInArrow(_count, "size long, step long, n long")
    by_class: dict[int, dict[int, int]] = {}
    # At most one row per length class and step, so a few thousand for any corpus.
    for size, step, n in counts.groupBy("size", "step").agg(F.sum("n")).collect():
        by_class.setdefault(size, {})[step] = n
    least = {}
    for size, steps in by_class.items():
        total, above = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            above += steps[step]
            if 10 ** (-step / STEPS) * total <= FALSE_SHARE * above:
                least[size] = step / STEPS
    return least


def all_spans(text: str, least: dict[int, float]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The pattern matches, and all spans with those that the tests add."""
    known = base_spans(text)
    added = [(start, 3, end) for start, end, evidence in candidates(text, known)
             if evidence >= least.get(length_class(end - start), math.inf)]
    return known, sorted(known + added) if added else known


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    Returns per row of ``docs``: ``doc_id``, the number of matches of each
    pattern (``n_assign``, ``n_access``, ``n_hex``), ``base_sha256`` (digest of
    the pattern matches written as ``kind:start:end``, joined by commas) and
    ``spans`` (all spans written likewise; ``random`` marks those that the tests
    add).  Places count characters.  A null text is empty and has no spans.
    """
    least = thresholds(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns: list[list] = [[] for _ in range(5)]
            for text in batch["text"].to_pylist():
                known, spans = all_spans(text or "", least)
                for kind in range(3):
                    columns[kind].append(sum(k == kind for _, k, _ in known))
                columns[3].append(hashlib.sha256(_joined(known).encode()).hexdigest())
                columns[4].append(_joined(spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(x, pa.int64()) for x in columns[:3]),
                 *(pa.array(x, pa.string()) for x in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span found replaced by ``mark``; all rows and other
    columns stay as they are."""
    least = thresholds(docs.select(F.col(text).alias("text")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            out = [value and _redacted(value, all_spans(value, least)[1], mark) for value in batch[text].to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)


def _redacted(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(documents_of(spark, folder))
