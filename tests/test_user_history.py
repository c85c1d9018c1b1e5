"""Versions of user details over several deliveries, against a plain loop. All users are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from cardlake.plans import user_history as history

USERS = "id string, " + ", ".join(f"{c} string" for c in history.DETAILS) + ", more string"
DAYS = [dt.date(2020, 1, 1), dt.date(2020, 2, 1), dt.date(2020, 3, 1), dt.date(2020, 4, 1)]
# Each delivery's users with a name and an e-mail address.
DELIVERED = [
    [("1", "Ann", "a@x"), ("2", "Bo", None), ("2", "Bo", "b@x"), ("3", None, None), ("1 ", "Ann", "a@x")],
    [("1", "Ann", "a@x"), ("2", "Bo", "b@x"), ("3", None, None), ("3", None, None)],
    [],
    [("1", "ann", "a@x"), ("2", "Bo", None), ("4", "Di", "d@x")],
]


def users(spark, rows):
    place = [history.DETAILS.index(c) + 1 for c in ("name", "email")]
    return spark.createDataFrame([tuple({0: i, place[0]: name, place[1]: email}.get(k) for k in range(11)) for i, name, email in rows], USERS)


def expected(deliveries):
    versions = {}
    for day, rows in zip(DAYS, deliveries):
        for user in {r[0] for r in rows}:
            email, name = min(((e, n) for i, n, e in rows if i == user), key=lambda x: [(v is not None, v or "") for v in x])
            known = versions.setdefault(user, [])
            if not known or known[-1][2:] != [name, email]:
                if known:
                    known[-1][1] = day
                known.append([day, None, name, email])
    return sorted((user, n, *v) for user, known in versions.items() for n, v in enumerate(known, 1))


def found(df):
    return sorted((r.user_id, r.version, r.valid_from, r.valid_to, r.name, r.email) for r in df.collect())


def test_each_delivery_adds_versions_and_a_repeated_one_nothing(spark, scratch, monkeypatch):
    root = f"{scratch}/history"
    assert found(history.user_history(spark, root)) == []
    for n, rows in enumerate(DELIVERED):
        for _ in range(2):
            assert found(history.apply_delivery(spark, root, users(spark, rows), DAYS[n])) == expected(DELIVERED[:n + 1])
    with pytest.raises(ValueError, match="comes after"):
        history.apply_delivery(spark, root, users(spark, []), DAYS[0])
    users(spark, []).write.parquet(f"{root}/delivery=000099_2021-01-01_stopped/part")  # what a stopped delivery leaves
    assert found(history.user_history(spark.newSession(), root)) == expected(DELIVERED)
