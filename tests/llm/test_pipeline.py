"""The stages of the corpus preparation on invented rows: null and repeated ids, copies, clashing column names."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm.exact_dedup import drop_exact_duplicates
from marketlens.llm.simhash import drop_near_duplicates

STORY = "the old miller walked down to the river every morning and counted the boats that came up from the sea "
OTHER = "a clear sky over the northern hills made the shepherds hope for a dry week and for an early harvest "
ROWS = [(1, STORY * 9), (2, STORY.upper() * 9), (3, STORY * 9 + "today"), (4, OTHER * 9), (4, OTHER * 9), (4, "something else"),
        (None, OTHER * 9), (None, "nobody knows the number of this text"), (None, "Nobody knows the number of this text"),
        (None, "another text without any number at all"), (5, None), (6, ""), (7, "1 2 3"), (8, "x" * 300_000)]


@pytest.fixture(scope="module")
def docs(spark):
    # key, row, group and unclear are names that the operators use inside
    rows = [(i, t, "en", None, len(t or ""), "k", 1, None, 2) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "key string, row int, `group` string, unclear int")


def test_one_row_of_each_text_stays(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect())
    best = {}
    for i, t in ROWS:
        best[(t or "").lower()] = max(best.get((t or "").lower(), 0), i or 0)
    assert got == sorted((i, t) for t, i in best.items())


def test_one_row_of_each_similar_group_stays(docs):
    kept = drop_near_duplicates(docs).collect()
    got = sorted((r.doc_id or 0, (r.text or "")[:9].lower()) for r in kept)
    assert got == [(0, "another t"), (0, "nobody kn"), (1, "the old m"), (4, "a clear s"), (4, "something"), (5, ""),
                   (7, "1 2 3"), (8, "x" * 9)]


def test_stages_pass_their_rows_on(spark, docs):
    for rows in (docs, docs.where("false")):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, "")
            assert rows.columns == docs.columns
        packed = corpus_pipeline.STAGES[-1][1](spark, rows, "")
        assert packed.agg(F.sum("length")).first()[0] == packed.where("start = 0").agg(F.sum("doc_tokens")).first()[0]


def test_run_reads_the_documents_of_a_folder(spark, docs, tmp_path):
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} >= {2, 4, None}
