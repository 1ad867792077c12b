"""Forecasting what each person will spend, from what they bought before.

The model never sees the months it is judged on.  With a cutoff one horizon before the
latest order, it learns from an earlier cutoff, one more horizon back: what people had
bought by then against what they spent up to the later cutoff.  It is then applied to
what they had bought by the later cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.models import fit_clv_regression, predict_clv

HORIZON = dt.timedelta(days=180)
FEATURES = ["orders", "revenue", "recent_orders", "recent_revenue", "recency_days", "tenure_days"]


def _time(at: dt.datetime) -> Column:
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")


def purchase_history(person_orders: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta = HORIZON) -> DataFrame:
    """Per person with an order up to ``cutoff``: ``FEATURES`` as of then; recent means within one horizon."""
    recent = F.col("purchase_ts") > _time(cutoff - horizon)

    def days(since: Column) -> Column:
        return F.timestamp_diff("SECOND", since, _time(cutoff)) / 86_400

    return person_orders.where(F.col("purchase_ts") <= _time(cutoff)).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_if(recent).cast("double").alias("recent_orders"),
        F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0)).cast("double").alias("recent_revenue"),
        days(F.max("purchase_ts")).alias("recency_days"),
        days(F.min("purchase_ts")).alias("tenure_days"),
    )


def with_later_revenue(history: DataFrame, person_orders: DataFrame, after: dt.datetime, until: dt.datetime, name: str) -> DataFrame:
    """Adds each person's revenue after ``after`` and up to ``until``, 0 without orders."""
    later = person_orders.where((F.col("purchase_ts") > _time(after)) & (F.col("purchase_ts") <= _time(until)))
    spent = later.groupBy("customer_unique_id").agg(F.sum("revenue").cast("double").alias(name))
    return history.join(spent, "customer_unique_id", "left").withColumn(name, F.coalesce(name, F.lit(0.0)))


def fit_forecast(person_orders: DataFrame, cutoff: dt.datetime, horizon: dt.timedelta = HORIZON) -> PipelineModel | None:
    """Least squares on orders up to ``cutoff`` only; None when nobody had bought one horizon earlier."""
    earlier = cutoff - horizon
    history = purchase_history(person_orders, earlier, horizon)
    train = with_later_revenue(history, person_orders, earlier, cutoff, "later_revenue")
    return None if train.isEmpty() else fit_clv_regression(train, FEATURES, "later_revenue")


def forecast(model: PipelineModel | None, history: DataFrame) -> DataFrame:
    """Adds ``predicted_revenue``, never negative; without a model it is what people spent in the last horizon."""
    if model is None:
        return history.withColumn("predicted_revenue", F.greatest("recent_revenue", F.lit(0.0)))
    predicted = predict_clv(model, history)
    return predicted.withColumn("predicted_revenue", F.greatest("predicted_clv", F.lit(0.0))).drop("predicted_clv")
