"""Packs hold every piece exactly once, without gaps, and their ids are the tokenizer's."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cardlake.llm.packing import pack, pack_documents, plan_packs, token_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(placed, size):
    packs = {}
    for r in placed:
        packs.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in packs.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= size
    return packs


def test_plans_hold_all_pieces():
    rng = random.Random(8)
    for size in (1, 7, 64, 4096):
        for _ in range(30):
            wanted = {rng.randint(1, size): rng.randint(1, 5000) for _ in range(rng.randint(1, 60))}
            held = {}
            for packs, contents in plan_packs(wanted, size):
                assert packs > 0 and sum(n * each for n, each in contents) <= size
                for n, each in contents:
                    held[n] = held.get(n, 0) + packs * each
            assert held == wanted


def test_rows_of_a_very_common_length_find_distinct_places(spark):
    rng = random.Random(9)
    rows = [(i, 10 if i % 3 else rng.randint(1, 100)) for i in range(5000)]
    placed = pack(spark.createDataFrame(rows, "id long, length long"), 100, ["id"]).collect()
    assert sorted((r.id, r.length) for r in placed) == rows
    assert len(check(placed, 100)) <= 1.03 * sum(n for _, n in rows) / 100 + 1


def test_pieces_give_back_the_documents(spark):
    rng = random.Random(10)
    texts = [None, "", " \n", "It's <|endoftext|>x", "Ünïcode space wide \x1c odd\x85", "é Ȩ́", "don't  12345 !!\n?",
             "word " * 9000, "x" * 5000] + [" ".join(rng.choices(["The", "cat", "d'été", "42", "<b>"], k=rng.randrange(900))) for _ in range(60)]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 2), (3, "again", 3)]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), TOKENIZER).collect()
    check(placed, 4096)
    library = Tokenizer.from_file(TOKENIZER)
    want = []
    for key, text, _ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want += [(str(key), a, len(ids[a:a + 4096]), zlib.crc32(np.array(ids[a:a + 4096], "<u4").tobytes()), len(ids)) for a in range(0, len(ids), 4096)]
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32, r.doc_tokens) for r in placed) == sorted(want)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert empty.select(token_ids("text", TOKENIZER, 2)).collect() == []
    assert pack_documents(empty, TOKENIZER).collect() == []
