"""Jobs whose result SQL cannot state: checked by laws, brute force or round trips."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cardlake.plans import jobs, refresh
from cardlake.sources.exports import load_export


def test_preview_rows_are_gold_rows(spark, data_root):
    src = f"{data_root}/sf0.01"
    preview = jobs.preview_transactions(spark, src, 10)
    gold = jobs.gold_transactions(spark, src)
    assert preview.count() == 10 and preview.distinct().count() == 10
    assert preview.exceptAll(gold).count() == 0


def test_a_refresh_stopped_after_any_step_goes_on_in_a_new_session(spark, data_root, scratch, monkeypatch):
    source, root = f"{data_root}/sf0.001", f"{scratch}/refresh"
    whole = refresh.refresh_all(spark, source, f"{scratch}/whole").collect()
    assert refresh.last_refresh(spark, source, root) is None
    write, written = refresh.write_text_file, []

    def stop_after_each(session, path, text):
        write(session, path, text)
        written.append(path)
        raise KeyboardInterrupt

    monkeypatch.setattr(refresh, "write_text_file", stop_after_each)
    for _ in range(len(refresh.STEPS)):
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_all(spark.newSession(), source, root)
    monkeypatch.undo()
    assert [path.rsplit("/", 1)[1] for path in written] == list(refresh.STEPS)
    stopped = f"{written[0].rsplit('/', 2)[0]}/gold/product_sales"
    assert refresh.last_refresh(spark, source, root) is None
    assert refresh.refresh_all(spark.newSession(), source, root).collect() == whole
    found = refresh.last_refresh(spark, source, root)
    counts = {r.table_name: r.row_count for r in whole}
    assert found.path("gold/product_sales") == stopped
    assert found.table("silver/transactions").count() == counts["silver_transactions"] > 100
    assert counts["bronze_transactions_raw"] == load_export(spark, source, "transactions_raw").count()
    assert refresh.refresh_all(spark, source, root).collect() == whole
    assert len(os.listdir(root)) == 2  # a complete run is not taken up again
    assert found.table("silver/transactions").count() == counts["silver_transactions"]


def test_customer_segments_cover_every_buyer(spark, data_root):
    src = f"{data_root}/sf0.01"
    seg = jobs.customer_segments(spark, src, k=4)
    gold = jobs.gold_transactions(spark, src)
    buyers = gold.where((F.col("declined") == F.lit(False)) & F.col("user_id").isNotNull()).select("user_id").distinct()
    assert seg.select("user_id").distinct().count() == seg.count() == buyers.count()
    means = {r.segment: r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(means) == [1, 2, 3, 4]
    assert [means[s] for s in sorted(means)] == sorted(means.values(), reverse=True)


def test_shared_iban_groups_brute_force(spark, data_root):
    cards = load_export(spark, f"{data_root}/sf0.01", "credit_cards_raw").select("user_id", "iban").collect()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    def norm(s):
        return re.sub(r"\s+", "", s)

    for r in cards:
        if r.user_id is None or r.iban is None:
            continue
        u, i = "u:" + norm(r.user_id), "i:" + norm(r.iban).upper()
        parent[find(u)] = find(i)
    groups: dict[str, list[str]] = {}
    for node in list(parent):
        if node.startswith("u:"):
            groups.setdefault(find(node), []).append(node[2:])

    def rank(u):
        return (0, int(u), u) if re.fullmatch(r"[+-]?\d+", u) else (1, 0, u)

    want = {u: (min(m, key=rank), len(m)) for m in groups.values() for u in m}
    got = {r.user_id: (r.group_id, r.group_size) for r in jobs.shared_iban_groups(spark, f"{data_root}/sf0.01").collect()}
    assert got == want
