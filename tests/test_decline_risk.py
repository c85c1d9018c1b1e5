"""Decline risks: learned where there is something to learn, close to the constant share where not."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardlake.plans import decline_risk, jobs

SPLIT = dt.datetime(2024, 1, 1)
FEATURES = ("transaction_id string, declined boolean, attempts_30d bigint, declines_30d bigint, hours_since_last double, "
            "usual_amount double, new_company boolean, transaction_ts timestamp_ntz")


def payments(spark, n=2000):
    """Made-up payments that are declined more often after earlier declines."""
    dice, rows = random.Random(7), []
    for i in range(n):
        attempts = dice.randrange(6)
        declines = dice.randint(0, attempts)
        declined = dice.random() < (0.8 if declines > 1 else 0.1)
        rows.append((str(i), None if i % 50 == 0 else declined, attempts, declines, float(i % 90) if attempts else None,
                     None if i % 7 == 0 else 20.0, i % 3 == 0, SPLIT + dt.timedelta(hours=i - n // 2)))
    rows.append(("empty", None, None, None, None, None, None, SPLIT))
    return spark.createDataFrame(rows, FEATURES)


def test_risks_follow_earlier_declines_and_nothing_later(spark, scratch):
    rows = payments(spark)
    decline_risk.learn_decline_risk(rows, SPLIT, f"{scratch}/risk")
    scores = decline_risk.decline_risk_scores(rows, SPLIT, f"{scratch}/risk")
    risks = {r.transaction_id: r.risk for r in scores.collect()}
    assert len(risks) == 1001 and all(0 <= r <= 1 for r in risks.values())
    report = decline_risk.decline_risk_error(scores, f"{scratch}/risk").first()
    assert report.payments == 980 and report.error < 0.7 * report.constant_error
    fewer = rows.where("transaction_ts < '2024-01-20'").withColumn("declined", F.lit(True))
    again = decline_risk.decline_risk_scores(fewer, SPLIT, f"{scratch}/risk").collect()
    assert again and all(risks[r.transaction_id] == r.risk for r in again)
    with pytest.raises(ValueError, match="known outcome"):
        decline_risk.learn_decline_risk(rows, dt.datetime(2000, 1, 1), f"{scratch}/none")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_risks_of_the_exports_are_no_worse_than_the_constant_share(spark, data_root, sf):
    report = jobs.decline_risk_error(spark, f"{data_root}/{sf}").first()
    assert report.payments > 0 and report.error <= 1.05 * report.constant_error
