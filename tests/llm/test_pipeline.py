"""The stages one by one on small rows, and the whole run on test tables."""

from __future__ import annotations

import corpus_pipeline as pipeline
from cardlake.llm import queries

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies int, target string"
EXTRA = ("_found", "_sha", "_row", "_name", "row", "doc", "number", "name", "_key", "_text", "size", "gone", "a.b")
STORY = "a long enough story about a cat that sat on the mat and then went home to sleep until the next morning came "
ROWS = [(i, t, "en", s, 1, i, "t") for i, t, s in [
    (1, STORY, "a"), (2, STORY.replace(" ", "  "), "a"), (3, None, None), (4, "", "a"), (5, "123", "b"), (6, "other words", None),
    (6, "other words", None), (7, STORY.upper(), "b"), (None, "nameless text here", "b"), (8, "yet another text", "b")]]


def test_each_stage_keeps_the_columns_and_the_right_rows(spark):
    docs = spark.createDataFrame(ROWS, COLUMNS)
    left = {}
    for name, stage in pipeline.STAGES[:4]:
        docs = stage(spark, docs, "").checkpoint()
        assert docs.schema == spark.createDataFrame([], COLUMNS).schema
        left[name] = sorted((r.doc_id or 0) for r in docs.collect())
    assert left["language identification"] == [0, 1, 2, 6, 6, 7, 8]
    assert left["exact deduplication"] == [0, 1, 6, 7, 8]
    assert left["near deduplication"] == [0, 1, 6, 8]
    assert set(left["source mixing"]) <= {0, 1, 6, 8}


def test_columns_of_any_name_survive_all_stages(spark):
    docs = spark.createDataFrame([(*row, *(f"{row[0]} {name}" for name in EXTRA)) for row in ROWS], COLUMNS + "".join(f", `{n}` string" for n in EXTRA))
    for _, stage in pipeline.STAGES[:4]:
        before, docs = docs, stage(spark, docs, "").checkpoint()
        assert docs.columns == before.columns and docs.count() and docs.distinct().exceptAll(before.distinct()).isEmpty()
        assert all(r[name] == f"{r.doc_id} {name}" for r in docs.collect() for name in EXTRA)
    assert pipeline.packed(spark, docs, "").count()


def test_near_copies_without_an_id_or_with_a_repeated_one(spark):
    rows = [(None, STORY), (None, STORY.upper()), (None, "nameless text here"), (None, "Nameless text here"),
            (7, STORY.upper()), (7, "yet another text"), (9, "Yet another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left) == [(0, "nameless text here"), (7, STORY.lower()), (7, "yet another text")]


def test_sources_without_ids_meet_their_targets(spark):
    rows = [(None, f"text {i} of {s}", s) for s in "abc" for i in range(300)]
    mixed = pipeline.mixed_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert taken == {"a": 600, "b": 250, "c": 500}


def test_texts_without_a_letter_go_even_if_no_language_is_known(spark):
    rows = [(1, "words", None), (2, None, None), (3, "", None), (4, "12 + 3", None), (5, "é", None), (6, None, "en")]
    left = pipeline.known_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "").collect()
    assert sorted(r.doc_id for r in left) == [1, 5]


def test_stages_take_an_empty_table(spark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), "").collect() == []


def test_run_over_odd_documents(spark, data_root):
    placed = pipeline.run(spark, f"{data_root}/odd")
    assert placed.count() > 500
    assert placed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 4096").isEmpty()


def test_queries_cover_all_documents(spark, data_root):
    for query in (queries.source_mix, queries.document_languages, queries.exact_duplicates, queries.near_duplicates):
        for folder in ("odd", "sf0.001"):
            found = query(spark, f"{data_root}/{folder}")
            assert found.count() == spark.read.parquet(f"{data_root}/{folder}/documents.parquet").count()
