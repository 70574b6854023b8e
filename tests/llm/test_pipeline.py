"""Every stage of the corpus pipeline on small rows made up for the test: repeated
rows, missing ids and values, a very short benchmark item, columns with clashing names."""

import random

import pytest

import corpus_pipeline

PICK = random.Random(11)
STOCK = ["".join(PICK.choices("etaoinshrdlu", k=PICK.randrange(3, 9))) for _ in range(900)]


def prose(count=80):
    return " ".join(PICK.choices(STOCK, k=count))


COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, found string, row_number int, component string"
PASSAGE = prose(25)
GOOD = [f"{prose()} Paris {prose()}" for _ in range(40)]
COPY = prose(200)
BAD = [" ".join(["### $$$"] * 60) for _ in range(20)]


def row(doc_id, text):
    return doc_id, text, None, None, None, "x", 7, "y"


ROWS = ([row(i, text) for i, text in enumerate(GOOD)] + [row(100 + i, text) for i, text in enumerate(BAD)]
        + [row(50, COPY)] * 3 + [row(None, COPY + " end")] * 2 + [row(None, f"{prose()} {PASSAGE} {prose()}")]
        + [row(60, None), row(None, "")])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, "Paris"), (3, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    spark.createDataFrame(ROWS, COLUMNS).write.parquet(f"{path}/documents.parquet")
    return path


def texts(docs):
    return sorted((r.text for r in docs.collect()), key=str)


def test_stages_on_odd_rows(spark, folder):
    docs = spark.createDataFrame(ROWS, COLUMNS).repartition(3)
    given = texts(docs)
    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns and set(GOOD) <= set(texts(good)) and not set(BAD) & set(texts(good))
    single = corpus_pipeline.one_of_each_group(spark, docs, folder)
    left = texts(single)
    assert single.columns == docs.columns and set(GOOD) <= set(left)
    assert sum(text is not None and text.startswith(COPY) for text in left) == 1
    assert left.count(BAD[0]) == 1 and left.count(None) == left.count("") == 1
    clean = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert texts(clean) == [text for text in given if PASSAGE not in (text or "")]
    assert texts(corpus_pipeline.without_secrets(spark, docs, folder)) == given
    pieces = corpus_pipeline.packed(spark, docs, folder)
    assert pieces.where("start = 0").count() == len(ROWS)


def test_stages_on_no_rows(spark, folder):
    none = spark.createDataFrame([], COLUMNS)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).where("start = 0")
    assert {r.doc_id for r in packed.collect()} >= set(range(40))
