"""Recency, frequency and monetary (RFM) scores and purchase cohorts, per person.

A person (``customer_unique_id``) may hold several customer ids, so both
reports merge a person's orders first.  Only orders of known customers with a
usable purchase time count; revenue is the item-line total of those orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.clv import customer_rows
from shoplens.operators.orders import order_heads, order_totals
from shoplens.operators.quantiles import exact_quantiles
from shoplens.sources.checkpoints import materialize

SCORE_PROBS = (0.2, 0.4, 0.6, 0.8)


def person_orders_with_items(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per dated order of a known customer: person, order_id, purchase_ts, revenue (decimal, 0 without items), has_items."""
    # Written out first, so that Spark can split a customer with very many orders in the join.
    people = materialize(customer_rows(customers).select("customer_id", "customer_unique_id"))
    heads = order_heads(orders).where(F.col("purchase_ts").isNotNull())
    totals = order_totals(items).select("order_id", "revenue")
    return (
        heads.join(totals, "order_id", "left")
        .join(people, "customer_id")
        .select(
            "customer_unique_id",
            "order_id",
            "purchase_ts",
            F.coalesce("revenue", F.lit(0)).alias("revenue"),
            F.col("revenue").isNotNull().alias("has_items"),
        )
    )


def person_orders(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """:func:`person_orders_with_items` without ``has_items``."""
    return person_orders_with_items(orders, items, customers).drop("has_items")


def _score(value: str, higher_is_better: bool = True):
    """1..5 from the number of quintile cuts strictly below the value (a value on a cut takes the lower band)."""
    above = sum(
        (F.col(value) > F.col(f"_{value}_{i}")).cast("int") for i in range(len(SCORE_PROBS))
    )
    return (F.lit(1) + above) if higher_is_better else (F.lit(len(SCORE_PROBS) + 1) - above)


def customer_rfm(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: days since the last purchase (to the latest purchase in the data), orders, revenue and 1-5 scores.

    Scores cut each measure at its exact 20/40/60/80% quantiles over persons;
    a low recency scores high.  The cuts come from the bounded-memory exact
    quantile path, one grouped pass for all three measures, and are attached
    as one broadcast row.
    """
    per_person = person_orders(orders, items, customers).groupBy("customer_unique_id").agg(
        F.max("purchase_ts").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"),
    )
    latest = per_person.agg(F.max("_last").alias("_ref"))
    measures = per_person.crossJoin(F.broadcast(latest)).select(
        "customer_unique_id",
        F.timestamp_diff("DAY", F.col("_last"), F.col("_ref")).alias("recency_days"),
        "frequency",
        "monetary",
    )
    measures = materialize(measures)
    names = ("recency_days", "frequency", "monetary")
    long = measures.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in names]))
    )
    q = exact_quantiles(long, "value", SCORE_PROBS, by=("measure",))
    cuts = q.agg(
        *[
            F.max(F.when((F.col("measure") == n) & (F.col("probability") == p), F.col("cut"))).alias(f"_{n}_{i}")
            for n in names
            for i, p in enumerate(SCORE_PROBS)
        ]
    )
    scored = measures.crossJoin(F.broadcast(cuts)).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        _score("recency_days", higher_is_better=False).alias("r_score"),
        _score("frequency").alias("f_score"),
        _score("monetary").alias("m_score"),
    )
    return scored.withColumn("rfm_cell", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")))


def cohort_retention(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: persons active, cohort size and retention share.

    Each person's orders are reduced to distinct (person, month) pairs before
    the cohort month is attached, so a very active person is one row per month.
    """
    months = person_orders(orders, items, customers).select(
        "customer_unique_id", F.trunc(F.to_date("purchase_ts"), "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohorts, "customer_unique_id")
        .select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_persons",
        "cohort_size",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"),
    )
