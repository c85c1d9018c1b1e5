"""The language model: exact counts, probabilities that add up to one, and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from cardlake.llm import language_model
from cardlake.llm.passages import word_hashes
from cardlake.llm.queries import text_likelihoods


def test_counts_and_base_scores_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_CHUNK", 50)
    rng = random.Random(15)
    rows = [(i, " ".join(rng.choices(["The", "the", "cat", "é", "É", "sat\n", f"w{i}"], k=rng.randrange(12)))) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    model = language_model.learn(docs.where("doc_id % 5 > 0"))

    def tokens(text):
        return [*(text or "").replace("T", "t").encode().split(), None]

    count = Counter(t for i, text in rows if i % 5 for t in tokens(text))
    total, words = sum(count.values()), len(count)
    for r in docs.withColumn("f", language_model.likelihood("text", model)).collect():
        own = tokens(r.text)
        assert (r.f.n_tokens, r.f.n_known, r.f.train_tokens) == (len(own), sum(count[t] > 0 for t in own), total)
        assert math.isclose(r.f.base_score, sum(math.log10((count[t] + 1) / (total + words + 1)) for t in own), rel_tol=1e-9)
        assert r.f.score <= 0

    # After any word, the known words, the end and one unknown word share probability one.
    known = np.r_[word_hashes([t for t in count if t]), language_model._END, word_hashes([b"never seen"])]
    for before in (b"the", b"cat", b"never seen"):
        pairs = np.stack([np.full(len(known), word_hashes([before])[0]), known], axis=1).ravel()
        assert math.isclose((10 ** model.score(pairs)[1][1::2]).sum(), 1, rel_tol=1e-9)


def test_beats_single_words_on_held_out_documents(spark, data_root):
    found = text_likelihoods(spark, f"{data_root}/sf0.01").where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    print(found)
    assert found[0] > found[1]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = language_model.learn(none)
    assert none.select(language_model.likelihood("text", model)).collect() == []
    assert spark.createDataFrame([("a b",)], "text string").select(language_model.likelihood("text", model).alias("f")).first().f.score == 0
