"""How people develop: what cohorts of new buyers earn, and who moves between value segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.clv import finish_metrics
from shoplens.operators.quantiles import exact_quantiles
from shoplens.operators.rfm import person_orders, person_orders_with_items
from shoplens.operators.segments import SEGMENT_LABELS, SEGMENT_PROBS
from shoplens.sources.checkpoints import materialize


def cohort_lifetime_value(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cohort and month since the first purchase: persons, revenue, revenue so far and its value per person.

    A cohort is everyone whose first dated order lies in one calendar month.  Each has a
    row for every month up to that of the latest order, also without orders.  Orders are
    summed per person and month before the cohort is attached, and running totals are
    taken over the small table of cohorts and months.
    """
    months = (
        person_orders(orders, items, customers)
        .groupBy("customer_unique_id", F.trunc(F.to_date("purchase_ts"), "month").alias("month"))
        .agg(F.sum("revenue").alias("_revenue"))
    )
    first = months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    earned = months.join(first, "customer_unique_id").groupBy("cohort_month", since).agg(
        F.sum("_revenue").alias("_revenue"), F.count_if(F.col("month") == F.col("cohort_month")).alias("_persons")
    )
    sizes = earned.groupBy("cohort_month").agg(
        F.sum("_persons").alias("persons"), F.max(F.expr("add_months(cohort_month, months_since)")).alias("_last")
    )
    last = sizes.agg(F.max("_last").alias("_end"))
    span = F.months_between("_end", "cohort_month").cast("int")
    grid = sizes.crossJoin(F.broadcast(last)).select("cohort_month", "persons", F.explode(F.sequence(F.lit(0), span)).alias("months_since"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.join(earned, ["cohort_month", "months_since"], "left").withColumn("_revenue", F.coalesce("_revenue", F.lit(0)))
    total = F.sum("_revenue").over(so_far).cast("double")
    return filled.select(
        "cohort_month",
        "months_since",
        "persons",
        F.col("_revenue").cast("double").alias("revenue"),
        total.alias("cumulative_revenue"),
        (total / F.col("persons")).alias("value_per_person"),
    )


def quarterly_clv(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Each person's CLV at the end of every quarter from their first to the last of all: customer_unique_id, quarter, clv.

    Orders are reduced to one row per person and quarter, and running totals over a
    person's quarters give what they had bought by each quarter's end.
    """
    rows = person_orders_with_items(orders, items, customers).withColumn("quarter", F.trunc(F.to_date("purchase_ts"), "quarter"))
    parts = materialize(
        rows.groupBy("customer_unique_id", "quarter").agg(
            F.sum("revenue").alias("_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.min("purchase_ts").alias("_first"),
            F.max("purchase_ts").alias("_last"),
            F.max("has_items").alias("_has_items"),
        )
    )
    last = parts.agg(F.max("quarter").alias("_end"))
    first = parts.groupBy("customer_unique_id").agg(F.min("quarter").alias("_begin")).crossJoin(F.broadcast(last))
    grid = first.select("customer_unique_id", F.explode(F.expr("sequence(_begin, _end, interval 3 months)")).alias("quarter"))
    so_far = Window.partitionBy("customer_unique_id").orderBy("quarter").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = {
        name: total(name).over(so_far)
        for name, total in [("_revenue", F.sum), ("order_count", F.sum), ("_first", F.min), ("_last", F.max), ("_has_items", F.max)]
    }
    by_then = grid.join(parts, ["customer_unique_id", "quarter"], "left").withColumns(running)
    return finish_metrics(by_then, "customer_unique_id", ("quarter",)).select("customer_unique_id", "quarter", "clv")


def segment_migration(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons per quarter and pair of value segments, at the end of the quarter before and of this one.

    Every quarter has cuts of its own, taken from CLV rounded to cents; the segment before
    is null for persons who had none.
    """
    clv = materialize(quarterly_clv(orders, items, customers).withColumn("clv", F.round("clv", 2)))
    cuts = exact_quantiles(clv, "clv", SEGMENT_PROBS, by=("quarter",)).groupBy("quarter").agg(
        *[F.max(F.when(F.col("probability") == p, F.round("cut", 2))).alias(f"_{i}") for i, p in enumerate(SEGMENT_PROBS)]
    )
    low, medium, high = SEGMENT_LABELS
    segment = F.when(F.col("clv") <= F.col("_0"), low).when(F.col("clv") <= F.col("_1"), medium).otherwise(high)
    # One row for each quarter: small enough to send to every task.
    placed = clv.join(F.broadcast(cuts), "quarter").select("customer_unique_id", "quarter", segment.alias("to_segment"))
    before = F.lag("to_segment").over(Window.partitionBy("customer_unique_id").orderBy("quarter"))
    moves = placed.withColumn("from_segment", before).groupBy("quarter", "from_segment", "to_segment")
    return moves.agg(F.count(F.lit(1)).alias("persons"))
