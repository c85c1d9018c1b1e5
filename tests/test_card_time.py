"""Card sessions and lifetimes on made-up payments: exact pauses, long sessions, cards still in use."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from cardlake.plans.card_time import card_lifetimes, card_sessions

SCHEMA = "card_id string, business_id string, declined boolean, amount decimal(28,9), transaction_ts timestamp_ntz, transaction_date date"
START = dt.datetime(2020, 1, 1)


def payments(spark, rows):
    return spark.createDataFrame([(c, b, d, Decimal(a), t, t.date()) for c, b, d, a, t in rows], SCHEMA)


def brute_force(rows, pause):
    sessions, last = [], {}
    for card, company, declined, amount, at in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[4])):
        if card not in last or at - last[card] >= pause:
            sessions.append([card, at, at, 0, 0, set(), 0])
        own, last[card] = sessions[-1], at
        own[2] = at
        own[3] += 1
        own[4] += declined is True
        own[5] |= {company}
        own[6] += amount if declined is False else 0
    return sorted((c, a, b, n, d, len(who), Decimal(total)) for c, a, b, n, d, who, total in sessions)


def test_sessions_equal_brute_force(spark):
    rng = random.Random(8)
    minutes = dt.timedelta(minutes=1)
    rows = [(rng.choice(["a", "b", None]), rng.choice("xyz"), rng.choice([True, False, None]), rng.randrange(9), START + minutes * rng.randrange(40_000))
            for _ in range(1500)]
    # One card without a pause for 70 days, with several attempts at some instants, and then pauses of exactly half an hour.
    rows += [("busy", "x", False, 1, START + 29 * minutes * i) for i in range(3500) for _ in range(1 + (i % 50 == 0))]
    rows += [("exact", rng.choice("xy"), True, 1, START + 30 * minutes * i - (i % 3 == 0) * dt.timedelta(microseconds=1)) for i in range(60)]
    rng.shuffle(rows)
    found = card_sessions(payments(spark, rows).repartition(6), pause=30).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 30 * minutes)
    assert card_sessions(payments(spark, []), pause=30).collect() == []


def test_lifetimes_count_cards_in_use_while_they_are_known_to_last(spark):
    day = dt.timedelta(days=1)
    uses = {"ended after 1": (0, 1), "ended after 3": (0, 3), "in use for 2": (998, 1000), "ended after 3 too": (5, 8), "later": (1100, 1200)}
    rows = [(card, "x", None, 1, START + day * n) for card, days in uses.items() for n in days] + [(None, "x", False, 1, START)]
    found = card_lifetimes(payments(spark, rows), (START + 1001 * day).date()).orderBy("days").collect()
    assert [(r.days, r.at_risk, r.ended) for r in found] == [(1, 4, 1), (3, 2, 2)]
    assert [r.survival for r in found] == [pytest.approx(3 / 4), 0]
