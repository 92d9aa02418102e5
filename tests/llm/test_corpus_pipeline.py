"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from conftest import table_folder

from scriptorium.llm.jobs import token_digests
from scriptorium.sources.tables import save

ODD = "doc_id long, text string, source string, score double, component_id long, size string"


def left(stage, spark, rows):
    """The ids and texts that a stage keeps of documents with clashing columns."""
    docs = spark.createDataFrame([(i, t, s, None, 1, "x") for i, t, s in rows], ODD)
    kept = save(stage(spark, docs, table_folder("sf0.001")), "stage")
    assert kept.columns == docs.columns
    assert kept.where("score IS NOT NULL OR component_id <> 1 OR size <> 'x'").isEmpty()
    return sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)


def test_exact_copies_go_by_id_and_text(spark):
    rows = [(1, "a b", "s"), (5, "a b", None), (5, "own", "s"), (9, "own", "s"), (2, None, "s"), (3, "", "s"),
            (None, "a b", "s"), (None, "alone", "s"), (7, "twice", "s"), (7, "twice", "s"),
            (None, "no id", "s"), (None, "no id", "s")]
    assert left(corpus_pipeline.drop_exact_copies, spark, rows) == sorted(
        [(5, "a b"), (9, "own"), (3, ""), (None, "alone"), (7, "twice"), (None, "no id")], key=str)


def test_near_copies_never_take_another_text_along(spark):
    rows = [(1, "Red green blue", "s"), (4, "red green BLUE", "s"), (4, "another text here", "s"),
            (6, "red green  blue", None), (8, None, "s"), (9, " ", "s"), (None, "red green blue", "s")]
    kept = left(corpus_pipeline.drop_near_copies, spark, rows)
    assert kept == sorted([r[:2] for r in rows if r[0] not in (6, 9)], key=str)


def test_odd_documents_pass_the_other_stages(spark):
    rows = [(1, None, None), (None, "", "s"), (2, "a quiet day " * 50, "s"), (3, "a calm sea " * 60, None)]
    assert left(corpus_pipeline.drop_toxic, spark, rows) == sorted((r[:2] for r in rows), key=str)
    mixed = left(corpus_pipeline.mix, spark, rows)
    assert {i for i, t in mixed} <= {1, 2, 3, None} and any(t for _, t in mixed)


def test_tokens_take_one_python_worker_a_task(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = token_digests(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted((r.doc_id, r.n_tokens) for r in found.collect()) == [(1, 2), (2, 0)]


def test_an_empty_table_goes_through_every_stage(spark):
    docs = spark.createDataFrame([], ODD)
    for name, stage in corpus_pipeline.STAGES:
        assert save(stage(spark, docs, table_folder("sf0.001")), "stage").count() == 0, name


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = table_folder("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        ids = kept
    tokens = corpus_pipeline.tokenize(spark, docs, folder).collect()
    assert len(tokens) == docs.count() and all(r.n_tokens == len(r.token_ids) for r in tokens)
