"""Company ranks, companies with shared customers and frequent baskets against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from cardlake.plans import jobs
from cardlake.plans.baskets import frequent_baskets
from cardlake.plans.reference_sql import COMPANY_LOOKALIKES_SQL
from compare import duck_connection


def dense_ranks(rows):
    """The rank equations solved as one dense system."""
    links = Counter((("company", b), ("card", c)) for b, c, declined in rows if declined is False and c is not None)
    nodes = sorted({x for pair in links for x in pair})
    at = {x: i for i, x in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in links.items():
        weights[at[a], at[b]] = weights[at[b], at[a]] = n
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
    assert ranks.sum() == pytest.approx(1)
    return {x[1]: ranks[i] for x, i in at.items() if x[0] == "company"}


def test_lookalikes_are_exact_and_nearly_complete(spark, data_root):
    want = {r[:2]: r[2:] for r in duck_connection(f"{data_root}/sf0.01").sql(COMPANY_LOOKALIKES_SQL).fetchall()}
    found = {(r.company_a, r.company_b): (r.shared_customers, r.similarity) for r in jobs.company_lookalikes(spark, f"{data_root}/sf0.01").collect()}
    assert found.items() <= want.items()
    assert len(found) >= 0.98 * len(want) > 0


def test_frequent_baskets_equal_brute_force(spark):
    rng = random.Random(7)
    bundles = [[3, 20, 100], [1, 2, 3, 4], [7, 8, 9, 10, 11]]
    rows = [[*rng.choice(bundles), *rng.choices(range(1, 30), k=rng.randrange(4))] for _ in range(400)] + [None, [], [999, 999], [3]]
    for row in rows[:400]:
        rng.shuffle(row)
    products = spark.createDataFrame([(i,) for i in [*range(1, 30), 100]], "product_id long")
    baskets = [set(r) - {999} for r in rows if r and set(r) - {999}]
    counts = Counter(s for b in baskets for n in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    for share, least in (("0.02", 3), ("0.0001", 5)):
        needed = max(least, float(share) * len(baskets))
        want = {(",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= needed}
        got = frequent_baskets(spark.createDataFrame([(r,) for r in rows], "product_ids array<long>"), products, min_share=share, min_baskets=least)
        assert {tuple(r) for r in got.collect()} == want and got.count() == len(want) > 20
