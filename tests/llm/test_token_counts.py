"""Counts of every prefix against the tokenizer itself."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from cardlake.llm.text import read
from cardlake.llm.token_counts import PrefixCounter, count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "   ", "a", "  a", " \n\n b\t", "I'll we're they've don't it's 'r 're x'", "!!'re", "a  \n  b   ", "<|endoftext|>",
       "a <|endoftext|>  b<|endoftext|><|endo", "é漢字🎉🎉 ñ", "x\x1cy\x85z\xa0 w", "----====----    ====", "12345 67", "  a　b"]


def test_every_prefix_equals_the_library():
    rng = random.Random(11)
    library, counter = Tokenizer.from_file(TOKENIZER), PrefixCounter(TOKENIZER)
    random_texts = ["".join(rng.choices(["the", "ing", " ", "  ", "\n", "'", "re", "ll", "Q", "é", "🎉", "1", "--", ".", "zx"], k=20)) for _ in range(300)]
    for text in ODD + random_texts:
        want = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert counter.counts(text).tolist() == want, text


def test_documents_and_budgets(spark, data_root):
    library = Tokenizer.from_file(TOKENIZER)
    docs = read(spark, f"{data_root}/odd", "documents").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, "long " * 30_000), (-2, "x" * 9000)], docs.schema))
    for r in docs.withColumn("found", count_tokens("text", TOKENIZER, 100, prefixes=True)).collect():
        text, found = r.text or "", r.found
        assert found.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert len(found.prefix_tokens) == len(text)
        if found.fitting < len(text):
            assert found.prefix_tokens[found.fitting - 1] <= 100 < min(found.prefix_tokens[found.fitting:])
