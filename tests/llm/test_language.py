"""Language identification: accuracy on rows it has not seen, and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm.language import _ngrams, identify, learn
from cardlake.llm.text import held_out, read


def test_accuracy_on_held_out_documents(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents").withColumn("test", held_out("doc_id", 4))
    model = learn(docs.where("not test"))
    assert model.languages == ["de", "en", "es", "fr"]
    found = docs.where("test").withColumn("found", identify(spark, "text", model))
    right, all_rows = found.agg(F.avg((F.col("found.language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert all_rows > 150 and right > 0.95


def test_odd_texts_do_not_depend_on_their_neighbours(spark):
    rows = [(1, "the cat and the dog", "en", 0), (2, "le chat et le chien", "fr", 0), (3, None, "fr", 0), (4, "rien", None, 0), (None, "the", "en", 0)]
    model = learn(spark.createDataFrame(rows, "doc_id long, text string, lang string, score int"))
    texts = [None, "", "123 !?", "the", "THE", "le", "é", "the dog " * 400_000, "漢字"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [docs.repartition(n).withColumn("p", identify(spark, "text", model)).orderBy("doc_id").select("p.*").collect() for n in (1, 5)]
    assert found[0] == found[1]
    assert [r.language for r in found[0]][:8] == ["und"] * 3 + ["en", "en", "fr", found[0][6].language, "en"]
    assert all(0 <= r.score <= 1 for r in found[0]) and found[0][8].language in ("en", "fr")


def test_runs_of_characters_are_whole_wherever_a_text_is_cut():
    texts = ["the cat and the dog, ünd 漢字", None, "", "a", "of two"]

    def found(characters):
        parts = list(_ngrams(texts, characters))
        return sorted(zip(np.concatenate([p[0] for p in parts]).tolist(), np.concatenate([p[1] for p in parts]).tolist()))

    whole = found(1000)
    assert len(whole) == 3 * sum(c.isalpha() for t in texts for c in t or "")
    assert all(found(n) == whole for n in range(1, 30))


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = learn(empty)
    assert spark.createDataFrame([("text",)], "text string").select(identify(spark, "text", model).alias("p")).first().p.language == "und"
