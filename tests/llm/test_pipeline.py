"""The corpus pipeline, stage by stage."""

import random

import corpus_pipeline
import pytest

# Names that the operators use themselves.
SCHEMA = "doc_id long, text string, removed string, tag int, _copy string, hits int, `set` int"


def prose(seed, n):
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(n))


SHARED = prose(0, 12)
ROWS = [(1, None), (2, ""), (3, " \n\n "), (4, "One."), (4, "One."), (None, "No id here."), (5, prose(5, 4000)),
        (6, SHARED + "\n" + prose(6, 40)), (7, SHARED + "\n" + prose(7, 40)), (8, prose(8, 60)), (9, prose(8, 60) + " more")]


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_keep_columns_and_take_odd_rows(spark, small_root, stage):
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2, 3) for r in ROWS], SCHEMA)
    assert stage(spark, docs.limit(0), small_root).count() == 0
    found = stage(spark, docs, small_root)
    assert found.columns == docs.columns
    rows = found.collect()
    assert {r[2:] for r in rows} == {("x", 1, "y", 2, 3)}
    assert {r.doc_id for r in rows} <= {r[0] for r in ROWS}


def test_decisions_take_effect(spark, small_root):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    clean = corpus_pipeline.without_toxic_texts(spark, docs, small_root)
    assert clean.count() == len(ROWS)
    cut = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_lines(spark, clean, small_root).collect()}
    assert cut[6] == ROWS[7][1] and cut[7] == prose(7, 40)
    near = [r.doc_id for r in corpus_pipeline.without_near_copies(spark, clean, small_root).collect()]
    assert near.count(4) == 1 and 8 in near and 9 not in near and {5, 6, 7} <= set(near)


def test_whole_run(spark, small_root):
    found = corpus_pipeline.run(spark, small_root)
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    assert found.join(docs, "doc_id", "left_anti").count() == 0
    assert 0.5 * docs.count() < found.select("doc_id").distinct().count() < docs.count()
