"""How far orders get, how long each step takes, and how many stood in each status when a day ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.numbers import percent
from shoplens.functions.times import parse_time
from shoplens.operators.quantiles import exact_quantiles
from shoplens.sources.checkpoints import materialize

# Stage names and the columns that time them, in the order an order passes them.
STAGES = [
    ("purchased", "order_purchase_timestamp"),
    ("approved", "order_approved_at"),
    ("shipped", "order_delivered_carrier_date"),
    ("delivered", "order_delivered_customer_date"),
]


def order_stage_funnel(orders: DataFrame) -> DataFrame:
    """Per stage: orders that reached it or a later one, their share of the stage before, and hours since that stage.

    An order's time at a stage is the earliest usable text over its rows.  Median and
    90th percentile are exact, over the orders timed at both stages; hours are negative
    where the times are reversed.
    """
    times = [F.min(parse_time(column)).alias(f"_{k}") for k, (_, column) in enumerate(STAGES, 1)]
    per_order = materialize(orders.groupBy("order_id").agg(*times))
    furthest = F.coalesce(*[F.when(F.col(f"_{k}").isNotNull(), F.lit(k)) for k in range(len(STAGES), 0, -1)])
    reached = per_order.agg(*[F.count_if(furthest >= k).alias(f"_{k}") for k in range(1, len(STAGES) + 1)])
    before = [F.lit(None).cast("long"), *[F.col(f"_{k}") for k in range(1, len(STAGES))]]
    rows = [
        F.struct(
            F.lit(k).alias("stage_no"),
            F.lit(name).alias("stage"),
            F.col(f"_{k}").alias("orders"),
            percent(F.col(f"_{k}"), before[k - 1]).alias("step_rate"),
        )
        for k, (name, _) in enumerate(STAGES, 1)
    ]
    steps = [
        F.struct(
            F.lit(k).alias("stage_no"),
            (F.timestamp_diff("SECOND", F.col(f"_{k - 1}"), F.col(f"_{k}")) / 3600).alias("hours"),
        )
        for k in range(2, len(STAGES) + 1)
    ]
    cuts = exact_quantiles(per_order.select(F.inline(F.array(*steps))), "hours", (0.5, 0.9), by=("stage_no",))
    hours = cuts.groupBy("stage_no").agg(
        F.max(F.when(F.col("probability") == 0.5, F.col("cut"))).alias("median_hours"),
        F.max(F.when(F.col("probability") == 0.9, F.col("cut"))).alias("p90_hours"),
    )
    return reached.select(F.inline(F.array(*rows))).join(F.broadcast(hours), "stage_no", "left")


#: The message that says where an order stands: of its highest version the latest to arrive, then the highest message id.
NEWEST = "max(struct(order_version, arrived_at_ms, message_id, order_status))"


def order_status_by_day(feed: DataFrame) -> DataFrame:
    """Per day and status: orders that stood in it when the day ended, as far as messages had arrived.

    Messages without a status say nothing, repeated and outdated ones change nothing.
    """
    day = F.floor(F.col("arrived_at_ms") / 86_400_000).cast("int")
    heard = feed.where(F.col("order_status").isNotNull())
    statuses = heard.select("order_status").distinct()
    return status_totals(heard.groupBy("order_id", day.alias("day_no")).agg(F.expr(NEWEST).alias("newest")), statuses)


def status_totals(daily: DataFrame, statuses: DataFrame) -> DataFrame:
    """Orders per day and status from each order's newest message of each day (order_id, day_no since 1970, newest).

    An order gives one step up and one down on the days its status changes; running
    totals of these steps, a row per day and status, are the result.
    """
    so_far = Window.partitionBy("order_id").orderBy("day_no")
    standing = daily.withColumn("newest", F.max("newest").over(so_far))
    standing = standing.select("order_id", "day_no", F.col("newest.order_status").alias("_now"))
    moved = standing.withColumn("_before", F.lag("_now").over(so_far)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    steps = moved.select(
        "day_no",
        F.inline(
            F.array(
                F.struct(F.col("_now").alias("order_status"), F.lit(1).alias("_step")),
                F.struct(F.col("_before").alias("order_status"), F.lit(-1).alias("_step")),
            )
        ),
    )
    changes = steps.where(F.col("order_status").isNotNull()).groupBy("day_no", "order_status").agg(F.sum("_step").alias("_step"))
    days = daily.agg(F.min("day_no").alias("_first"), F.max("day_no").alias("_last")).where(F.col("_first").isNotNull())
    grid = statuses.crossJoin(F.broadcast(days)).select("order_status", F.explode(F.sequence("_first", "_last")).alias("day_no"))
    total = Window.partitionBy("order_status").orderBy("day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(changes, ["day_no", "order_status"], "left").select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("day_no")).alias("day"),
        "order_status",
        F.sum(F.coalesce("_step", F.lit(0))).over(total).alias("orders"),
    )
