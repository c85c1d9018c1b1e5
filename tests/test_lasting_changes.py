"""Changes that last: a stopped list goes on, a repeated one changes nothing. The new transaction is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardlake.plans import lasting_changes as lasting

NEW = {"transaction_id": "new-1", "card_id": "unknown card", "company_id": "unknown company", "amount": Decimal("1.50"), "declined": False}
OLD = {**NEW, "transaction_id": "new-2", "transaction_ts": dt.datetime(2015, 1, 1)}


def rows(wh):
    return {table: {r[key]: r for r in wh.table(f"star/{table}").collect()} for table, key in lasting.KEYS.items()}


def test_changes_last_and_are_applied_once(spark, data_root, scratch):
    source, root = f"{data_root}/sf0.001", f"{scratch}/star"
    lasting.apply_changes(spark, source, root, {})
    before = rows(lasting.open_star(spark, source, root))
    card = min(before["dim_cards"])
    cut = sorted(r.transaction_ts for r in before["fact_transactions"].values())[50]

    def stopped(wh):
        lasting.archive(cut)(wh)
        raise KeyboardInterrupt

    changes = {"insert": lasting.insert([NEW, OLD], dt.datetime(2025, 1, 1)), "iban": lasting.correct_ibans([(card, "ZZ1")]), "archive": lasting.archive(cut)}
    with pytest.raises(KeyboardInterrupt):
        lasting.apply_changes(spark, source, root, {**changes, "archive": stopped})
    report = lasting.apply_changes(spark.newSession(), source, root, changes).collect()
    after = rows(lasting.open_star(spark.newSession(), source, root))

    old = {i for i, r in before["fact_transactions"].items() if r.transaction_ts < cut}
    assert after["transactions_backup"].keys() == old | {"new-2"}
    assert after["fact_transactions"].keys() == before["fact_transactions"].keys() - old | {"new-1"}
    assert after["dim_cards"][card].iban == "ZZ1" and "unknown card" in after["dim_cards"] and "unknown company" in after["dim_companies"]
    for r in report:
        a, b = before[r.table_name], after[r.table_name]
        assert r[1:] == (len(a), len(b.keys() - a.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys()), len(a.keys() - b.keys()), len(b)), r
    assert lasting.apply_changes(spark, source, root, changes).collect() == report
    lasting.apply_changes(spark, source, root, {"again": changes["insert"]})  # both are known, one in the archive
    assert rows(lasting.open_star(spark, source, root)) == after
