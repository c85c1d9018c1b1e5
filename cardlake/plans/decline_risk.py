"""How likely a card payment is to be declined, learned from earlier payments."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _split_time(split: dt.datetime) -> Column:
    return F.lit(str(split)).cast("timestamp_ntz")


def _inputs(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of what was known before each payment; a missing value is 0 beside a mark that it is missing."""
    def size(c: str) -> Column:
        return F.signum(c) * F.log1p(F.abs(c))

    numbers = {"_attempts": size("attempts_30d"), "_declines": size("declines_30d"),
               "_decline_share": F.col("declines_30d") / F.nullif("attempts_30d", F.lit(0)),
               "_hours": size("hours_since_last"), "_amount": size("usual_amount"), "_new": F.col("new_company").cast("int")}
    filled = {name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in numbers.items()}
    missing = {f"{name}_missing": c.isNull().cast("double") for name, c in numbers.items()}
    columns = filled | missing
    return VectorAssembler(inputCols=list(columns), outputCol="_inputs").transform(rows.withColumns(columns)).drop(*columns)


def learn_decline_risk(features: DataFrame, split: dt.datetime, path: str) -> None:
    """Fit a logistic regression to the payments before ``split`` with a known outcome, and store it in ``path``.

    ``features`` are those of ``card_use.decline_features`` with transaction_ts.
    Beside the model goes the share of declines it was learned from. Without
    any known outcome there is nothing to learn, which is an error.
    """
    known = features.where((F.col("transaction_ts") < _split_time(split)) & F.col("declined").isNotNull()) \
        .withColumn("_declined", F.col("declined").cast("double"))
    share = known.agg(F.count(F.lit(1)).alias("payments"), F.avg("_declined").alias("decline_share"))
    if not share.first().payments:
        raise ValueError(f"no payment before {split} has a known outcome")
    model = LogisticRegression(featuresCol="_inputs", labelCol="_declined", family="binomial", regParam=0.01).fit(_inputs(known))
    model.save(f"{path}/model")
    share.write.parquet(f"{path}/learned_from")


def decline_risk_scores(features: DataFrame, split: dt.datetime, path: str) -> DataFrame:
    """The risk of each payment at or after ``split`` by the model stored in ``path``; its own outcome plays no part."""
    later = features.where(F.col("transaction_ts") >= _split_time(split))
    model = LogisticRegressionModel.load(f"{path}/model").setFeaturesCol("_inputs").setProbabilityCol("_chances")
    return model.transform(_inputs(later)).select("transaction_id", "declined", vector_to_array("_chances")[1].alias("risk"))


def decline_risk_error(scores: DataFrame, path: str) -> DataFrame:
    """One row: scored payments with a known outcome, the mean squared error of their risks, and that of the constant share."""
    share = scores.sparkSession.read.parquet(f"{path}/learned_from").first().decline_share
    known = scores.where(F.col("declined").isNotNull())
    outcome = F.col("declined").cast("double")
    return known.agg(F.count(F.lit(1)).alias("payments"), F.avg(F.pow(F.col("risk") - outcome, 2)).alias("error"),
                     F.avg(F.pow(F.lit(share) - outcome, 2)).alias("constant_error"))
