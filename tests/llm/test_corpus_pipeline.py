"""The stages from raw documents to tokens, on rows made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, fp string, size int"


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(2, 9))) for _ in range(n))


def table(spark, rows):
    """Documents with two columns more, named like some that the stages use themselves."""
    return spark.createDataFrame([(i, t, lang, source, len(t or ""), "x", 7) for i, t, lang, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 400)
    return table(spark, [
        (1, long, "en", "web"), (2, long + " end", "en", "web"), (1, long, "en", "web"),   # copies and a repeated row
        (3, prose(3), "en", "web"), (3, prose(4), "en", None),                             # two texts under one id
        (None, prose(5), "en", "books"), (None, prose(6), None, "books"),                  # two texts without an id
        (7, None, "en", "web"), (8, "", "en", "web"), (9, " \n", None, None), (10, "12 34", "en", "web")])


def test_one_near_copy_stays_and_different_texts_under_one_id_do_too(spark, docs):
    left = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert left.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in left.collect()]
    expected = [(1, prose(1, 400)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (7, None), (10, "12 34")]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_stages_pass_on_every_clean_text(spark, docs):
    more = [(20 + k, prose(100 + k, 300), "en", "web") for k in range(40)]
    kept = docs.union(table(spark, more))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, "")
        assert kept.columns == docs.columns, name
    clean = {prose(1, 400), prose(3), prose(4), prose(5), prose(6)} | {text for _, text, _, _ in more}
    assert {r["text"] for r in before.collect()} == clean
    words = sum(len(t.split()) for t in clean)
    assert abs(sum(len(r["text"].split()) for r in kept.collect()) - words) <= 3   # one word for each source


def test_stages_accept_an_empty_table(spark):
    kept = table(spark, [])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.count() == 0, name


def test_columns_named_like_those_of_the_stages_come_back_unchanged(spark, docs):
    names = ["_id", "_hash", "_number", "cut", "_text", "_judged", "_copy", "judged", "row", "a.b"]
    kept = docs.select("*", *[F.concat(F.lit(f"{n} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))).alias(n)
                              for n in names])
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == columns, name
    rows = kept.collect()
    assert rows and all(r[n] == f"{n} {'none' if r.doc_id is None else r.doc_id}" for r in rows for n in names)
