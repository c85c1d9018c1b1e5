"""Quality trees: held-out accuracy, flat traversal and odd texts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import quality
from cardlake.llm.queries import document_quality
from cardlake.llm.text import read


def test_held_out_accuracy(spark, data_root):
    scored = document_quality(spark, f"{data_root}/sf0.1").join(read(spark, f"{data_root}/sf0.1", "labels"), "doc_id").where("held_out")
    found = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")),
                       F.avg(F.when(F.col("quality") == 0, 1 - F.col("predicted")))).first()
    print(found)
    assert found[0] > 0.95 and found[1] > 0.8


def test_trees_learn_a_rule_of_two_columns():
    rng = np.random.default_rng(12)
    rows = rng.random((4000, 5), np.float32)
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    trees = quality.grow(rows[:3000], labels[:3000])
    assert ((trees.score(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_odd_texts_and_no_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x" * 3_000_000), (None, "é !")], "doc_id long, text string")
    measured = docs.withColumn("statistics", quality.text_statistics("text")).withColumn("label", F.lit(None).cast("int"))
    trees = quality.learn(measured)
    scores = [r[0] for r in measured.select(quality.judge(spark, "statistics", trees)).collect()]
    assert scores == [0.5] * 5
