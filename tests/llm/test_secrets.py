"""Randomness tests on ordinary strings and on keys, all made up for the test."""

import random
import string

from logtide.llm import secrets

WORDS = ("market report city council votes new budget school teachers strike weather storm coast train station "
         "film review best phones price team wins final match minister talks trade deal energy rises hospital "
         "staff record summer heat python packages config module handler service request factory index").split()


def ordinary(pick):
    def some(mark, least, most):
        return mark.join(pick.choices(WORDS, k=pick.randrange(least, most)))

    day = f"{pick.randrange(2000, 2027)}/{pick.randrange(1, 13):02}/{pick.randrange(1, 29):02}"
    return pick.choice([
        f"https://example.org/news/{day}/{some('-', 3, 7)}", f"https://example.org/{some('-', 4, 8)}-{pick.randrange(10**8)}",
        f"/usr/local/{some('/', 3, 6)}/x86_64", some("_", 4, 7).upper(), some("_", 4, 7) + "_v2",
        "".join(word.title() for word in pick.choices(WORDS, k=5)) + "Impl",
        f"https://example.org/item/{pick.getrandbits(32):08x}-1b2c-4d3e-8f90-{pick.getrandbits(48):012x}"])


def test_links_paths_and_names_are_no_secrets(spark):
    pick = random.Random(8)
    names = [ordinary(pick) for _ in range(600)]
    keys = ["".join(pick.choices(string.ascii_letters + string.digits + "-_", k=40)) for _ in range(40)]
    docs = spark.createDataFrame([(i, f"see {text} there") for i, text in enumerate(names + keys)], "doc_id long, text string")
    found = {row.doc_id for row in secrets.find_secrets(docs).collect() if "random" in row.spans}
    assert found == set(range(600, 640))
    alone = secrets.find_secrets(docs.where("doc_id < 600")).where("spans <> ''").count()
    assert alone == 0


def runs(text, allowed, least):
    """Maximal runs of the allowed characters, found character by character."""
    found, start = [], None
    for at, char in enumerate(text + "\0"):
        if char in allowed:
            start = at if start is None else start
        elif start is not None:
            found += [(start, at)] if at - start >= least else []
            start = None
    return found


def test_patterns_match_a_search_character_by_character():
    pick = random.Random(9)
    for _ in range(300):
        text = "".join(pick.choices(["0a1b2c", "deadbeef", " ", "é", "AKIA", "Z9Q", "x", "AK", "77"], k=30))
        spans = secrets.base_spans(text)
        assert [(a, b) for a, kind, b in spans if kind == 2] == runs(text, set("0123456789abcdef"), 24)
        keys, at = [], 0
        while (at := text.find("AKIA", at)) >= 0:
            end = next(i for i in range(at, len(text) + 1) if i == len(text) or text[i] not in string.ascii_uppercase + string.digits)
            keys += [(at, end)] if end - at >= 20 else []
            at = end
        assert [(a, b) for a, kind, b in spans if kind == 1] == keys
