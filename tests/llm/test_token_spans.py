"""Token alignment against a brute-force version, on texts made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from logtide.llm import packing, token_spans

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, bundle string, links int, n long"
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b   c", "\n\n x\n y\t z", "tabs\t\tand\r\nlines \n ", "don't we'll I'm",
    "naïve café déjà vu", "漢字かな交じり文 と 空白", "🙂🙃 🧑‍🚀 🇨🇭", "ﬁ ligature", "é combining ́x", " no break ",
    "　wide　 space", "control \x00\x01\x1c \x1f x\x85y", "literal ▁ mark", "fine ▁", "<|endoftext|> a<|endoftext|>", "<s> </s> <unk> <0x41>",
    "x" * 5000, "word " * 3000, "12345 67,890.12 $5.00 (a) [b] {c}", "ẞİı \U00010330\U0001F600x", "http://a.example/b?c=d&e=f"]


def brute_force(texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    table = token_spans.byte_level_table()
    rows, total = [], Counter()
    for text in texts:
        if not text:
            rows.append(None)
            continue
        sides = [[(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]]
        if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            rows.append(None)
            continue
        ends = []
        for side in sides:
            at, own = 0, {}
            for n, (i, x) in enumerate(side):
                at += len(x)
                own[at] = (n, i)
            ends.append(own)
        common = sorted(set(ends[0]) & set(ends[1]))
        groups, last = [], (0, 0)
        for cut in common:
            stop = (ends[0][cut][0] + 1, ends[1][cut][0] + 1)
            groups.append("|".join(",".join(str(i) for i, _ in side[p:q]) for side, p, q in zip(sides, last, stop)))
            last = stop
        links = [(ends[0][c][1], ends[1][c][1]) for c in common]
        total.update(links)
        rows.append((len(sides[0]), len(sides[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, i), n in total.items():
        best[i] = max(best.get(i, 0), n)
    return [(0,) * 6 + ("",) if r is None else (
        r[0], r[1], r[2], len(r[3]), sum(total[x] == best[x[1]] for x in r[3]), sum(total[x] for x in r[3]), r[4])
        for r in rows]


def random_texts(count, seed=5):
    pick = random.Random(seed)
    parts = ["the", "The", " ", "  ", "\n", "é", "ß.", "漢", "🙂", "ing", "12", "-", "'s", "\t", "x", " ", "zebra,", " a", "́"]
    return ["".join(pick.choices(parts, k=pick.randrange(1, 40))) for _ in range(count)]


def test_alignment_matches_brute_force(spark, monkeypatch):
    texts = TEXTS + random_texts(300) + TEXTS[5:15]
    docs = spark.createDataFrame([(i if i % 50 else None, t, str(i), 1, 2) for i, t in enumerate(texts)], SCHEMA)
    found = token_spans.align_tokens(docs.repartition(5), *FILES).collect()
    expected = brute_force(texts)
    assert sorted((r.doc_id or 0, tuple(r)[1:]) for r in found) == sorted(
        (i if i % 50 else 0, row) for i, row in enumerate(expected))


def test_rare_stretches_are_forgotten():
    aligner, whole = token_spans.SpanAligner(*FILES, most=40), token_spans.SpanAligner(*FILES)
    for start in range(0, 300, 10):
        stretches = [f"n{i}é" for i in range(start, start + 10)] + ["often"] * 3
        a, b = aligner.numbers(stretches), whole.numbers(stretches)
        assert [aligner.groups[i] for i in a] == [whole.groups[i] for i in b]
        assert all(np.array_equal(x, y) for x, y in zip(aligner.links_of(a), whole.links_of(b)))
        assert len(aligner.known) <= 60


@pytest.mark.parametrize("rows", [[], [(1, None, "", 1, 1)]])
def test_tables_without_tokens(spark, rows):
    found = token_spans.align_tokens(spark.createDataFrame(rows, SCHEMA), *FILES).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_encoder_that_forgets_rare_words_gives_the_same_ids():
    few, plain = packing.TextEncoder(FILES[0], most_words=30), Tokenizer.from_file(FILES[0])
    for start in range(0, 200, 20):
        texts = [f"often n{i} é{i}, x" for i in range(start, start + 20)]
        ids, firsts = few.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:])] == [
            plain.encode(t, add_special_tokens=False).ids for t in texts]
