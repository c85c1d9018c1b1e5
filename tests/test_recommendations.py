"""Recommendations on made-up purchases in which users keep to their own kind of product."""

from __future__ import annotations

import datetime as dt
import random

from cardlake.plans import recommendations

AS_OF = dt.datetime(2024, 1, 1)


def test_personal_taste_beats_popularity_and_nothing_is_recommended_twice(spark):
    rng = random.Random(10)
    products = spark.createDataFrame([(i,) for i in range(1, 61)], "product_id long")
    rows = []
    for user in range(200):  # two thirds of what a user buys is of one of three kinds
        own = range(1 + user % 3 * 20, 21 + user % 3 * 20)
        for _ in range(12):
            basket = [rng.choice(own) if rng.random() < 0.67 else rng.randrange(1, 61) for _ in range(2)]
            rows.append((f"u{user}", basket, AS_OF - dt.timedelta(days=rng.randrange(-300, 700)), False))
    rows += [("u0", [999], AS_OF - dt.timedelta(days=5), False), ("declined", [1], AS_OF - dt.timedelta(days=5), True),
             ("later", [1], AS_OF, False), (None, [2], AS_OF - dt.timedelta(days=5), False), ("all", [*range(1, 58)], AS_OF - dt.timedelta(days=5), False)]
    gold = spark.createDataFrame(rows, "user_id string, product_ids array<long>, transaction_ts timestamp_ntz, declined boolean")
    found = recommendations.product_recommendations(gold, products, AS_OF, k=5)
    bought = {}
    for user, basket, at, declined in rows:
        if user and not declined and at < AS_OF:
            bought.setdefault(user, set()).update(basket)
    got = {}
    for r in found.orderBy("user_id", "position").collect():
        got.setdefault(r.user_id, []).append((r.position, r.product_id))
    assert got.keys() == bought.keys()
    for user, own in got.items():
        ids = [i for _, i in own]
        assert [p for p, _ in own] == list(range(1, min(5, 60 - len(bought[user] - {999})) + 1))
        assert len(set(ids)) == len(ids) and not set(ids) & bought[user] and set(ids) <= set(range(1, 61))
    counts = recommendations.compare_with_popularity(found, gold, products, AS_OF, k=5).first()
    assert counts.hits > 1.2 * counts.popular_hits > 0


def test_no_purchases(spark):
    gold = spark.createDataFrame([], "user_id string, product_ids array<long>, transaction_ts timestamp_ntz, declined boolean")
    assert recommendations.product_recommendations(gold, spark.createDataFrame([(1,)], "product_id long"), AS_OF).collect() == []
