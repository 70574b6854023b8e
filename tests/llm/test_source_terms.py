"""The source audit against a brute-force version, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from logtide.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, term string, share long"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows):
    count, seen = defaultdict(Counter), defaultdict(Counter)
    sources = defaultdict(set)
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        count[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    out = []
    for lang, names in sources.items():
        kept = [t for t, docs in seen[lang].items() if docs >= 30]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {name: shares(count[lang, name]) for name in names}
        whole = shares(sum((count[lang, name] for name in names), Counter()))
        for name, p in own.items():
            parts = {
                "pair": [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != name],
                "term": [(p[t] - whole[t], t) for t in kept if count[lang, name][t] and p[t] > whole[t]]}
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, name, part, item, value, rank) for rank, (value, item) in enumerate(found, 1)
                        if part == "pair" or rank <= 50]
    return sorted(out)


def made_up(seed=1):
    pick = random.Random(seed)
    stock = ["a", "Zu", "straße", "ÉCOLE", "b" * 8, "c" * 9, "d" * 16, "e" * 17, "e" * 16 + "f", "漢字" * 5, "x" * 40,
             "İstanbul", "abcdefgh", "abcdefghi", "🙂"] + [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    rows = []
    for i in range(900):
        source = pick.choice(["one", "two", "three", None, ""])
        weights = [1 + (hash((k, len(source or ""))) % 7) for k in range(len(stock))]
        rows.append((pick.choice([" ", "1", "\n", "\x00", "_"]).join(pick.choices(stock, weights, k=pick.randrange(60))),
                     pick.choice(["en", "en", "de", None]), source))
    rows += [(None, "en", "silent"), ("", "xx", "rare"), ("only here", "xx", "other"), ("y" * 300_000 + " A a", "de", "one")]
    return rows + rows[:20]


def test_audit_matches_brute_force(spark, monkeypatch):
    rows = made_up()
    monkeypatch.setattr(source_terms, "CELLS", 150)  # several blocks of terms
    docs = spark.createDataFrame([(i, *row, "t", 3) for i, row in enumerate(rows)], SCHEMA).repartition(4)
    found = sorted(tuple(r) for r in source_terms.source_divergence(docs).collect())
    assert found == brute_force(rows)


def test_empty_table_gives_no_rows(spark):
    assert source_terms.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_terms_lie_together_in_document_order():
    terms = [b"abc", b"ab", b"abcdefgh", b"abc", b"abcdefghi", b"abcdefghi", b"q" * 33, b"z" * 60, b"q" * 33, b"ab"]
    buffer = np.frombuffer(b"".join(terms), np.uint8)
    lengths = np.array([len(t) for t in terms])
    runs = []
    for order, new in source_terms.sorted_runs(buffer, np.cumsum(lengths) - lengths, lengths):
        for place, start in zip(order.tolist(), new.tolist()):
            runs = runs + [[place]] if start else runs[:-1] + [runs[-1] + [place]]
    assert sorted(runs) == [[0, 3], [1, 9], [2], [4, 5], [6, 8], [7]]
