"""Spelling variants against brute force: every pair of words one letter apart, forms, roots and odd texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from cardlake.llm import spelling
from cardlake.sources.scratch import stored


def one_apart(a, b):
    """Whether one inserted, deleted or replaced letter makes a word the other."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(found, shortest, least, ratio):
    counts = {w: n for w, n in Counter(w for w in found if w and len(w) >= shortest).items() if n >= least}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return rows


def as_rows(frame):
    found = frame.collect()
    assert len({r.word for r in found}) == len(found)
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found}


def test_variants_equal_brute_force(spark):
    rng = random.Random(31)
    words = ["".join(rng.choices("abé", k=rng.randrange(3, 9))) for _ in range(500)] + ["aaaaaaa", "aaaaaaaa", "abababab", "babababa"]
    found = [w for w in words for _ in range(rng.choice([1, 2, 2, 3, 40, 700]))] + [None, ""]
    rows = [(w, "x") for w in found]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "word string, key string").repartition(5)
    want = brute_force(found, 4, 2, 10)
    assert any(r[4] not in (w, r[2]) for w, r in want.items())  # some forms have forms themselves
    assert as_rows(spelling.variants(frame, shortest=4, least=2, ratio=10)) == want


def test_texts_are_cut_into_whole_runs_of_letters(spark):
    texts = ["Spelling SPELLING, spelled1 x-ÀÉÎõöÿß short", None, "", "\t", "Łódźabcdefg", "×÷×÷×÷× abcdefǵhijklmn", "longword " * 30_000]
    rows = [(i if i != 3 else None, t, 1, "w") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n long, word string")
    found = Counter((r.doc_id, r.word) for r in spelling.occurrences(frame, shortest=7).collect())
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    want = Counter((k, w.translate(lower)) for k, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert found == want


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string")).collect() == []
    assert spelling.variants(spark.createDataFrame([("abcdefg",)] * 3, "word string")).select("word", "form", "root").collect() == [("abcdefg", None, "abcdefg")]


def test_pivots_are_the_cheapest_separate_bigrams():
    rng = random.Random(5)
    for _ in range(300):
        places = [(i, rng.randrange(9)) for i in sorted(rng.sample(range(12), rng.randrange(3, 9)))]
        a, b = spelling.pivots(places)
        costs = dict(places)
        assert b >= a + 2
        assert costs[a] + costs[b] == min(m + n for i, m in places for j, n in places if j >= i + 2)


def test_keys_of_words_are_never_broadcast(spark):
    words = stored(spark.createDataFrame([("planets", 20), ("planet", 2)], "word string, n long"))  # of known, small size
    pairs = spelling.near_words(words)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in pairs.collect()} == {("planets", 20, "planet", 2), ("planet", 2, "planets", 20)}
