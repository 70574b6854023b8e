"""Corpus operators on small rows made up for the tests, odd ones included."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logtide.llm import (
    chat, decontamination, language, near_dedup, packing, quality, quality_rules, secrets, superminhash, toxicity)
from logtide.llm.words import span_hashes, text_buffer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, label string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \n\t ", "one", "é" * 40, "word " * 30_000, "a\x00b\r\nc", "🙂 🙂 🙂"]


def frame(spark, texts, langs=None, first=0):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(first + i, t, langs[i] if langs else None, f"s{i % 3}" if i % 4 else None, None, 7, "x")
         for i, t in enumerate(texts)], SCHEMA).repartition(3)


def words(count, seed, stock=400):
    pick = random.Random(seed)
    return [f"w{pick.randrange(stock)}" for _ in range(count)]


def brute_groups(texts, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    return group, [len(s) for s in sets]


@pytest.mark.parametrize("given, percent", [((85,), 85), ((), 80)])
def test_near_duplicates_match_brute_force(spark, given, percent):
    texts = list(ODD)
    for family in range(6):
        base = words(120, family)
        for copy in range(7):
            changed, pick = list(base), random.Random(family * 100 + copy)
            for _ in range(pick.choice([0, 0, 1, 2, 3, 5])):
                changed[pick.randrange(len(changed))] = f"new{pick.random()}"
            texts.append(" ".join(changed))
    found = {r.doc_id: r for r in near_dedup.near_duplicates(frame(spark, texts), *given).collect()}
    groups, sizes = brute_groups(texts, percent)
    assert [found[i].component_id for i in range(len(texts))] == groups
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.component_id == r.doc_id) for r in found.values())


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.near_duplicates(frame(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_superminhash_estimates_similarity():
    pick = np.random.default_rng(1)
    pool = pick.integers(0, 2**63, 1500).astype(np.uint64)
    a, b = pool[:1000], pool[500:]
    signs = superminhash.signatures(np.concatenate((a, b)), np.array([0, 1000, 2000]), 240)
    assert abs((signs[0] == signs[1]).mean() - 1 / 3) < 0.1


def test_packing_is_whole_and_gapless(spark):
    texts = ODD + [" ".join(words(300, i)) + " isn't, it? <|endoftext|>  x" for i in range(30)]
    rows = packing.pack_documents(frame(spark, texts), TOKENIZER).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for row in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert row.offset == at
            at += row.length
        assert at <= packing.WINDOW and at & (at - 1) == 0
    assert packing.pack_documents(frame(spark, ["x"]).where("doc_id < 0"), TOKENIZER).count() == 0


def test_every_window_holds_the_target_mixture():
    pick = np.random.default_rng(2)
    supply = np.append(pick.integers(50_000, 90_000, 19), 700_000)
    total = int(supply.sum())
    windows = [packing.WINDOW] * (total // packing.WINDOW) + [total % packing.WINDOW]
    window, source, size = packing.fill_windows(supply, windows)
    taken = np.zeros((len(windows), 20), int)
    taken[window, source] = size
    assert (taken.sum(axis=0) == supply).all() and (taken.sum(axis=1) == windows).all()
    assert abs(taken[:-1] - supply / total * packing.WINDOW).max() <= 20


def test_lanes_hold_every_source_at_its_share(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_TOKENS", 1 << 15)
    # One source has a third of all text, another a single very long document; many rows have no id.
    rows = [(i if i % 3 else None, " ".join(words(200, i)), "hot" if i % 3 == 0 else f"s{i % 7}") for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, " ".join(words(20_000, 1)), "long")], "doc_id long, text string, source string")
    found = packing.pack_documents(docs.repartition(4), TOKENIZER).toPandas()
    full = found[found.groupby("sequence_id").length.transform("sum") == packing.WINDOW]
    share = found.groupby("source").length.sum() / found.length.sum()
    mixed = full.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert found.sequence_id.floordiv(1 << 32).nunique() > 4
    assert (mixed / packing.WINDOW - share).abs().max().max() < 0.08


def test_secrets(spark):
    # Credentials made up for the test.
    token = "q9XzLr4TbW2mVk8sYd3HfNc7Gp5JtA1e"
    texts = ODD + [f'é Password: "abc123!" AKIA{"Z9" * 8} {"0a1b2c3d" * 3} secret=ab', f"see {token} there"]
    found = {r.doc_id: r for r in secrets.find_secrets(frame(spark, texts)).collect()}
    assert found[8].spans == "assign:2:19,access:22:42,hex:43:67"
    assert (found[8].n_assign, found[8].n_access, found[8].n_hex) == (1, 1, 1)
    assert found[9].spans == "random:4:36"
    assert all(found[i].spans == "" for i in range(8))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(frame(spark, texts)).collect()}
    assert clean[9] == "see [secret] there" and [clean[i] for i in range(8)] == ODD


def test_ordinary_names_are_not_random():
    for name in ("internationalization-of-things", "/usr/local/share/python/packages", "1" * 30, "-" * 40):
        assert secrets.randomness(name) < 4


def test_rules_reject_hosts_that_mostly_fail(spark):
    good = [" ".join(words(60, i, 10_000)) for i in range(60)]
    rows = [(i, t, "good") for i, t in enumerate(good[:50])] + [(50 + i, "ab " * 50, "bad") for i in range(40)]
    rows += [(90, good[50], "bad"), (91, good[51], None), (92, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert all(found[i].kept for i in range(50)) and found[91].kept
    assert not found[90].kept and not found[90].base_failed
    assert found[50].n_repeat_words == 50 and found[50].base_failed and found[92].base_failed


@pytest.mark.parametrize("texts", [ODD, []])
def test_models_without_labels(spark, texts):
    docs = frame(spark, texts or ["x"]).where("doc_id >= 0" if texts else "doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for scored in (toxicity.score_toxicity(docs, labels), quality.score_quality(docs, labels)):
        assert all(0 <= r.score <= 1 for r in scored.collect())
    names, table = language.learn_languages(docs)
    assert {r.lang_pred for r in language.predict_languages(docs, names, table).collect()} <= {"und"}


def test_models_learn(spark):
    texts = [" ".join(words(80, i) + (["vile", "nasty"] if i % 3 == 0 else [])) for i in range(240)]
    texts = [t if i % 5 else t.replace(" ", "### ") for i, t in enumerate(texts)]
    docs = frame(spark, texts, ["aa" if i % 2 else "bb" for i in range(240)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 5 > 0)) for i in range(160)],
                                   "doc_id long, toxic int, quality int")
    toxic = [r.predicted == (r.doc_id % 3 == 0) for r in toxicity.score_toxicity(docs, labels).collect() if r.doc_id >= 160]
    good = [r.predicted == (r.doc_id % 5 > 0) for r in quality.score_quality(docs, labels).collect() if r.doc_id >= 160]
    assert np.mean(toxic) > 0.9 and np.mean(good) > 0.9


def test_rare_words_do_not_share_the_weight_of_toxic_ones(spark):
    # Two rare words made up for the test; the first one's hash begins with the same 20 bits as that of "vile".
    names = ["vile", *(f"q{''.join(chr(97 + i // 26 ** k % 26) for k in range(5))}" for i in range(6_000_000))]
    buffer, offsets = text_buffer(pa.array(names))
    first = span_hashes(buffer, offsets[:-1], offsets[1:]) >> np.uint64(44)
    alike = names[1 + int(np.flatnonzero(first[1:] == first[0])[0])]
    texts = [" ".join(["plain", "text"] * 20 + (["vile"] if i % 3 == 0 else ["mild"])) for i in range(240)]
    docs = frame(spark, [*texts, f"plain text {alike}", "plain text zzyzx"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert scores[240] == pytest.approx(scores[241]) and scores[0] > 0.5 > scores[1]


def test_mixed_languages(spark):
    one, two = "the cat and the dog were there with them ", "der hund und die katze waren nicht hier "
    docs = frame(spark, [one * 3, two * 3] * 20, ["en", "de"] * 20)
    names, table = language.learn_languages(docs)
    found = {r.doc_id: r for r in language.predict_languages(
        frame(spark, [one * 4, two * 4, one * 9 + two * 5, "12 34", None]), names, table).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert found[2].languages == ["en", "de"] and found[0].languages == ["en"]


def test_a_text_may_hold_any_number_of_languages(spark):
    # Five languages made up for the test, each with letters of its own.
    texts = [" ".join("".join(random.Random(f"{i}{k}").choices("abcdefghijklmnopqrstuvwxy"[5 * i:5 * i + 5], k=6))
                      for k in range(40)) for i in range(5)]
    names, table = language.learn_languages(frame(spark, texts * 8, [f"l{i}" for i in range(5)] * 8))
    found = language.predict_languages(frame(spark, [" ".join(texts)]), names, table).first()
    assert sorted(found.languages) == names


def test_passages_with_edits(spark):
    item = " ".join(words(40, 5, 9999))
    edited = item.replace(item[50:53], "Q", 1).upper()
    other = " ".join(words(300, 6, 9999))
    docs = frame(spark, [f"é {item} end", f"{other} {edited}", other, item[:60], *ODD])
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (1, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, bench).collect()}
    assert set(found) == {0, 1}
    assert (found[0].start, found[0].end, found[0].distance) == (2, 2 + len(item), 0)
    assert 1 <= found[1].distance <= 3 and found[1].start == len(other) + 1
    assert decontamination.find_passages(docs, bench.where("item_id > 9")).count() == 0


def test_most_passages_with_many_edits_are_found(spark):
    pick = random.Random(3)
    stock = ["".join(pick.choices("etaoinshrdlu", k=pick.randrange(2, 9))) for _ in range(900)]
    items = [" ".join(pick.choices(stock, k=30))[:100].strip() for _ in range(80)]
    texts = []
    for item in items:  # damaged on purpose: a letter in six or more is another
        chars = list(item)
        for at in pick.sample(range(len(chars)), len(chars) * 18 // 100):
            chars[at] = pick.choice("etaoinshrdlu")
        texts.append(" ".join([*pick.choices(stock, k=20), "".join(chars), *pick.choices(stock, k=20)]))
    due = {i for i, (item, text) in enumerate(zip(items, texts))
           if decontamination.edit_distance_within(item, text)[0] <= decontamination.MOST_EDITS * len(item)}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {r.doc_id for r in decontamination.find_passages(frame(spark, texts), bench).collect() if r.doc_id == r.item_id}
    assert len(due) > 70 and found <= due and len(found) >= 0.93 * len(due)


def test_passages_without_spaces_and_short_ones(spark):
    pick = random.Random(4)
    chinese, thai = ("".join(chr(pick.randrange(low, high)) for _ in range(300)) for low, high in ((0x4E00, 0x9000), (0xE01, 0xE2F)))
    quoted = " ".join(words(30, 12, 9999))
    texts = [chinese, thai, f"x({quoted})", "see 'forty two', or not", "forty twofold", "他说四十二。", ""]
    items = [chinese[100:160], thai[100:160], quoted, "forty two", "四十二"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end, r.distance)
             for r in decontamination.find_passages(frame(spark, texts), bench).collect()}
    assert found == {(0, 0, 100, 160, 0), (1, 1, 100, 160, 0), (2, 2, 2, 2 + len(quoted), 0), (3, 3, 5, 14, 0), (5, 4, 2, 5, 0)}


def test_passage_without_its_first_word_opens_a_document(spark):
    item = " ".join(["first", *words(40, 8, 9999)])
    docs = frame(spark, [" ".join(words(300, 9, 9999)), item.removeprefix("first "), ""]).coalesce(1).sort("doc_id")
    found = decontamination.find_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.start, r.end, r.distance) for r in found] == [(1, 0, len(item) - 6, 6)]


def test_edit_distance_matches_dynamic_programming():
    pick = random.Random(2)
    for _ in range(40):
        a, b = ("".join(pick.choices("abc", k=pick.randrange(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert decontamination.edit_distance_within(a, b)[0] == min(row)


def test_transcripts(spark):
    # Chat turns made up for the test.
    text = "System: Be brief.\nUser: What is two and two?\nAssistant: Four.\nNote: it is even.\n\nAnd three?\nAssistant: Five."
    rows = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, " \n", "x")], "conv_id long, transcript string, role string")
    found = sorted(chat.format_chats(rows).collect(), key=lambda r: r.turn)
    assert {r.conv_id for r in found} == {1}
    assert [r.role for r in found][:3] == ["system", "user", "assistant"] and found[-1].role == "assistant"
    assert found[1].rendered == "<|user|>\nWhat is two and two?\n<|end|>\n"
