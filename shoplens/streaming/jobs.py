"""Streaming jobs: funnel, daily revenue, CLV, order de-duplication, late-order quarantine and status upsert.

Every job takes the feed locations and a state folder.  The state folder holds
the checkpoints and fact sinks; rerunning a job with the same state folder
continues where it stopped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from shoplens.functions.times import parse_time
from shoplens.operators import clv as clv_ops
from shoplens.operators import funnel, marketplace, stages
from shoplens.operators.orders import is_delivered
from shoplens.sources.schemas import CUSTOMERS, ORDER_ITEMS, SHOP_ORDERS
from shoplens.sources.checkpoints import materialize
from shoplens.streaming.feeds import append_facts, read_facts, run_all


@dataclass
class Feeds:
    """Streams of the three exports."""

    orders: DataFrame
    items: DataFrame | None = None
    customers: DataFrame | None = None


def _project(schema: StructType, cols: list[str]) -> StructType:
    return StructType([schema[c] for c in cols])


ORDER_FACT_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
ITEM_FACT_COLUMNS = ["order_id", "order_item_id", "price"]


def ingest_order_facts(feeds: Feeds, state: str, once: bool = True) -> None:
    """Appends each distinct order fact and item line exactly once to the state folder."""
    queries = [
        append_facts(
            feeds.orders.select(*ORDER_FACT_COLUMNS), None, f"{state}/facts/orders", f"{state}/checkpoints/orders", once
        )
    ]
    if feeds.items is not None:
        queries.append(
            append_facts(
                feeds.items.select(*ITEM_FACT_COLUMNS),
                ["order_id", "order_item_id"],
                f"{state}/facts/order_items",
                f"{state}/checkpoints/order_items",
                once,
            )
        )
    run_all(queries)


def order_facts(spark: SparkSession, state: str) -> DataFrame:
    return read_facts(spark, f"{state}/facts/orders", _project(SHOP_ORDERS, ORDER_FACT_COLUMNS))


def item_facts(spark: SparkSession, state: str) -> DataFrame:
    return read_facts(spark, f"{state}/facts/order_items", _project(ORDER_ITEMS, ITEM_FACT_COLUMNS))


def order_funnel_stream(spark: SparkSession, feeds: Feeds, state: str) -> DataFrame:
    """Brings the running totals up to date and returns the funnel over everything that has arrived.

    The stream's state remembers every customer, order and delivered order, so each
    micro-batch adds only the ids that it saw first, and the funnel is the sum of these
    few numbers.  A retried micro-batch writes its numbers again; each batch counts once.
    """
    steps = F.when(is_delivered(), F.array(F.lit("order"), F.lit("delivered"))).otherwise(F.array(F.lit("order")))
    reached = feeds.orders.select(F.explode(steps).alias("step"), F.col("order_id").alias("id"))
    seen = reached.union(feeds.customers.select(F.lit("customer"), "customer_id")).dropDuplicates(["step", "id"])
    folder = f"{state}/funnel_totals"

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("step").agg(F.count(F.lit(1)).alias("n"))
        new.coalesce(1).write.mode("append").parquet(f"{folder}/batch={batch_id}")

    writer = seen.writeStream.option("checkpointLocation", f"{state}/checkpoints/order_funnel").foreachBatch(add)
    writer.trigger(availableNow=True).start().awaitTermination()
    schema = "step string, n long, batch long"
    log = spark.read.schema(schema).parquet(folder) if _exists(spark, folder) else spark.createDataFrame([], schema)
    totals = log.groupBy("batch", "step").agg(F.max("n").alias("n"))

    def total(step: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("n"))), F.lit(0))

    return funnel.conversion_rates(
        totals.agg(
            total("customer").alias("total_customers"),
            total("order").alias("total_orders"),
            total("delivered").alias("delivered_orders"),
        )
    )


def daily_revenue_stream(spark: SparkSession, feeds: Feeds, state: str) -> DataFrame:
    """Brings the facts up to date and returns orders, item lines and revenue per purchase day."""
    ingest_order_facts(Feeds(feeds.orders, feeds.items, None), state)
    return marketplace.daily_revenue(order_facts(spark, state), item_facts(spark, state))


def order_status_stream(spark: SparkSession, feed: DataFrame, state: str, delay: str = "1 hour") -> DataFrame:
    """Brings the daily standings up to date and returns orders per day and status, for all days that are over.

    Messages carry the time they arrived.  The stream's state holds the newest message of
    each order for days that are still open.  Once the watermark, ``delay`` behind the
    latest arrival, has passed the end of a day, its standings are appended for good and
    leave the state, so the state holds a day or two of orders however long the feed runs.
    """
    heard = feed.where(F.col("order_status").isNotNull()).withColumn("_arrived", F.timestamp_millis("arrived_at_ms"))
    newest = heard.withWatermark("_arrived", delay).groupBy(F.window("_arrived", "1 day").alias("_day"), "order_id")
    # Days start at midnight UTC, whatever the session's time zone.
    day = F.floor(F.unix_seconds(F.col("_day.start")) / 86_400).cast("int")
    daily = newest.agg(F.expr(stages.NEWEST).alias("newest")).select("order_id", day.alias("day_no"), "newest")
    writer = daily.writeStream.format("parquet").option("checkpointLocation", f"{state}/checkpoints/order_status")
    writer.outputMode("append").trigger(availableNow=True).start(f"{state}/facts/order_status").awaitTermination()
    closed = read_facts(spark, f"{state}/facts/order_status", daily.schema)
    return stages.status_totals(closed, closed.select("newest.order_status").distinct())


def _exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder of written Parquet files exists; other errors of the storage are raised."""
    try:
        spark.read.parquet(folder)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def current_clv(spark: SparkSession, state: str) -> DataFrame:
    """The stored CLV table: the latest logged row of every customer."""
    log = spark.read.parquet(f"{state}/clv_log")
    latest = F.max_by(F.struct(*clv_ops.CLV_COLUMNS[1:]), "version")
    return log.groupBy("customer_id").agg(latest.alias("_r")).select("customer_id", "_r.*")


def _append_with_touches(stream: DataFrame, keys: list[str] | None, state: str, name: str, touched: list[str]) -> StreamingQuery:
    """De-duplicates a feed and, per micro-batch, appends its new rows and the keys they touch.

    A retried micro-batch may append its rows twice; every reader
    de-duplicates facts by key, so a repeat never changes a result.
    """
    deduped = stream.dropDuplicates(keys) if keys else stream.dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").parquet(f"{state}/clv_facts/{name}/batch={batch_id}")
        batch.select(*touched).distinct().write.mode("append").parquet(f"{state}/clv_touched/{name}/batch={batch_id}")
        batch.unpersist()

    return (
        deduped.writeStream.option("checkpointLocation", f"{state}/checkpoints/clv_{name}")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def _facts(spark: SparkSession, state: str, name: str, schema: StructType) -> DataFrame:
    folder = f"{state}/clv_facts/{name}"
    if not _exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).select(*schema.fieldNames())


def _touched_since(spark: SparkSession, state: str, name: str, after: int, cols: list[str]) -> tuple[DataFrame | None, int]:
    folder = f"{state}/clv_touched/{name}"
    if not _exists(spark, folder):
        return None, after
    touched = spark.read.parquet(folder)
    latest = touched.agg(F.max("batch")).first()[0]
    return touched.where(F.col("batch") > after).select(*cols).distinct(), int(latest)


def clv_stream(spark: SparkSession, feeds: Feeds, state: str) -> DataFrame:
    """Ingests the feeds and upserts the CLV of every customer touched since the last refresh.

    Each micro-batch logs the keys it touched (customer ids of new orders and
    customer rows, order ids of new item lines).  A refresh recomputes CLV only
    for the affected customers, from their orders, those orders' item lines
    and their customer rows, and appends the rows that changed to the stored
    CLV table, an append-only log keyed by customer and version; readers take
    each customer's latest row.
    """
    queries = [
        _append_with_touches(feeds.orders.select(*ORDER_FACT_COLUMNS), None, state, "orders", ["customer_id"]),
        _append_with_touches(feeds.items.select(*ITEM_FACT_COLUMNS), ["order_id", "order_item_id"], state, "order_items", ["order_id"]),
        _append_with_touches(feeds.customers.select("customer_id"), None, state, "customers", ["customer_id"]),
    ]
    run_all(queries)
    orders = _facts(spark, state, "orders", _project(SHOP_ORDERS, ORDER_FACT_COLUMNS))
    items = _facts(spark, state, "order_items", _project(ORDER_ITEMS, ITEM_FACT_COLUMNS))
    customers = _facts(spark, state, "customers", _project(CUSTOMERS, ["customer_id"]))

    progress_dir = f"{state}/clv_progress"
    done = {"orders": -1, "order_items": -1, "customers": -1}
    if _exists(spark, progress_dir):
        for r in spark.read.parquet(progress_dir).groupBy("source").agg(F.max("batch").alias("b")).collect():
            done[r.source] = r.b
    # The log itself says which versions are taken: a run may have stopped before it noted its progress.
    version = 0
    if _exists(spark, f"{state}/clv_log"):
        version = spark.read.parquet(f"{state}/clv_log").agg(F.coalesce(F.max("version") + 1, F.lit(0))).first()[0]
    t_orders, b_orders = _touched_since(spark, state, "orders", done["orders"], ["customer_id"])
    t_items, b_items = _touched_since(spark, state, "order_items", done["order_items"], ["order_id"])
    t_customers, b_customers = _touched_since(spark, state, "customers", done["customers"], ["customer_id"])
    parts = [t for t in (t_orders, t_customers) if t is not None]
    if t_items is not None:
        parts.append(orders.join(t_items, "order_id", "left_semi").select("customer_id"))
    if parts:
        affected = parts[0]
        for extra in parts[1:]:
            affected = affected.unionByName(extra)
        affected = materialize(affected.distinct())
        mine = orders.join(affected, "customer_id", "left_semi")
        fresh = clv_ops.clv_all_orders(
            mine,
            items.join(mine.select("order_id").distinct(), "order_id", "left_semi"),
            customers.join(affected, "customer_id", "left_semi"),
        )
        if _exists(spark, f"{state}/clv_log"):
            stored = current_clv(spark, state)
            cond = fresh["customer_id"] == stored["customer_id"]
            for c in clv_ops.CLV_COLUMNS[1:]:
                cond = cond & fresh[c].eqNullSafe(stored[c])
            changed = fresh.join(stored, cond, "left_anti")
        else:
            changed = fresh
        changed.withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(f"{state}/clv_log")
        marks = [("orders", b_orders), ("order_items", b_items), ("customers", b_customers)]
        spark.createDataFrame([(src, b, version) for src, b in marks], "source string, batch long, version long").write.mode(
            "append"
        ).parquet(progress_dir)
    if not _exists(spark, f"{state}/clv_log"):
        return clv_ops.clv_all_orders(orders, items, customers).limit(0)
    return current_clv(spark, state)


def order_dedup_stream(spark: SparkSession, orders: DataFrame, state: str) -> DataFrame:
    """Appends each distinct raw order row once to the stored table and returns the table."""
    run_all([append_facts(orders, None, f"{state}/orders_dedup", f"{state}/checkpoints/orders_dedup")])
    return read_facts(spark, f"{state}/orders_dedup", SHOP_ORDERS)


# Lifecycle rank of an order status; a higher rank is a later state of the order.
STATUS_RANK = {
    "created": 1,
    "approved": 2,
    "invoiced": 3,
    "processing": 4,
    "shipped": 5,
    "delivered": 6,
    "unavailable": 7,
    "canceled": 7,
}


def _status_rank():
    norm = F.lower(F.trim(F.col("order_status")))
    expr = F.lit(0)
    for status, rank in STATUS_RANK.items():
        expr = F.when(norm == status, F.lit(rank)).otherwise(expr)
    return expr


def order_status_upsert(spark: SparkSession, orders: DataFrame, state: str) -> DataFrame:
    """Keeps one current row per order: the row with the latest lifecycle status seen so far.

    A streaming aggregation holds one row per order in its state and emits the
    orders whose current row changed in each micro-batch; those updates are
    appended to a versioned log, and the stored table is each order's latest
    logged row.  Ties in status are broken by the later delivery, carrier and
    approval times, then by the full row text, so the choice never depends on
    arrival order.
    """
    ranked = orders.withColumn(
        "_key",
        F.struct(
            _status_rank().alias("rank"),
            F.coalesce(parse_time("order_delivered_customer_date"), F.lit(None).cast(TimestampNTZType())).alias("d"),
            parse_time("order_delivered_carrier_date").alias("c"),
            parse_time("order_approved_at").alias("a"),
            F.to_json(F.struct(*SHOP_ORDERS.fieldNames())).alias("row"),
        ),
    )
    current = ranked.groupBy("order_id").agg(F.max_by(F.struct(*SHOP_ORDERS.fieldNames()), "_key").alias("_r"))

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.select("_r.*").withColumn("version", F.lit(batch_id).cast("long")).write.mode("append").parquet(
            f"{state}/order_status_log/batch={batch_id}"
        )

    q = (
        current.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state}/checkpoints/order_status")
        .foreachBatch(write_updates)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    log = spark.read.parquet(f"{state}/order_status_log")
    latest = F.max_by(F.struct(*SHOP_ORDERS.fieldNames()), "version")
    return log.groupBy("order_id").agg(latest.alias("_r")).select("_r.*")


def finished_attempts(spark: SparkSession, state: str, kind: str) -> DataFrame:
    """The ``live`` or ``quarantine`` rows of :func:`late_order_quarantine`, each once."""
    rows = spark.read.parquet(f"{state}/{kind}").withColumn("attempt", F.col("attempt").cast("string"))
    return rows.join(spark.read.parquet(f"{state}/high_water").select("attempt"), "attempt", "left_semi").drop("attempt", "batch")


#: Successive rows of a file that one task compares with each other.
ARRIVAL_RANGE = 10_000


def with_latest_before(orders: DataFrame, time: str = "purchase_ts") -> DataFrame:
    """Adds ``latest_before``, the latest ``time`` of all rows that arrived before each row.

    Rows are compared within short ranges, and the latest time of each range is
    carried forward to all later ones, so no task orders more than one range.
    """
    ranged = orders.withColumns({"_file": F.col("arrival.file"), "_range": F.floor(F.col("arrival.row") / ARRIVAL_RANGE)})
    earlier = Window.orderBy("_file", "_range").rowsBetween(Window.unboundedPreceding, -1)
    tops = ranged.groupBy("_file", "_range").agg(F.max(time).alias("_top"))
    carried = tops.select("_file", "_range", F.max("_top").over(earlier).alias("_carried"))
    within = Window.partitionBy("_file", "_range").orderBy("arrival.row").rowsBetween(Window.unboundedPreceding, -1)
    compared = ranged.withColumn("_own", F.max(time).over(within)).join(carried, ["_file", "_range"])
    return compared.select(*orders.columns, F.greatest("_own", "_carried").alias("latest_before"))


def late_order_quarantine(spark: SparkSession, orders: DataFrame, state: str, allowed_lateness_days: int = 3) -> DataFrame:
    """Routes each micro-batch of orders to the live table or, when it arrives late, to a quarantine.

    A row is late when its purchase time is more than ``allowed_lateness_days``
    older than the latest purchase time of all earlier micro-batches (the
    high-water mark), or when it has no usable purchase time.  If ``orders`` has
    ``arrival`` (see :func:`shoplens.streaming.feeds.with_arrival`), earlier rows
    of the same micro-batch count too, so it does not matter how a feed is cut
    into micro-batches.  Live rows feed
    the aggregates; quarantined rows keep their reason and can be replayed.
    The high-water mark of each batch is written after its outputs and names the
    attempt that wrote them, so a restarted query routes the same way and what an
    unfinished attempt left behind is never read.
    """
    marks = f"{state}/high_water"

    def route(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("purchase_ts", parse_time("order_purchase_timestamp"))
        previous, attempt = None, uuid.uuid4().hex
        if _exists(spark, marks):
            if not spark.read.parquet(marks).where(F.col("batch") == batch_id).isEmpty():
                return
            previous = spark.read.parquet(marks).where(F.col("batch") < batch_id).agg(F.max("high_water")).first()[0]
        latest = F.lit(previous).cast("timestamp_ntz")
        if "arrival" in parsed.columns:
            parsed, latest = with_latest_before(parsed), F.greatest(latest, "latest_before")
        limit = latest - F.expr(f"INTERVAL {int(allowed_lateness_days)} DAYS")
        reason = F.when(F.col("purchase_ts").isNull(), F.lit("no_purchase_time")).when(F.col("purchase_ts") < limit, F.lit("late"))
        routed = parsed.withColumn("reason", reason).drop("arrival", "latest_before").persist()
        routed.where(F.col("reason").isNull()).drop("reason").write.mode("append").parquet(f"{state}/live/batch={batch_id}/attempt={attempt}")
        routed.where(F.col("reason").isNotNull()).write.mode("append").parquet(f"{state}/quarantine/batch={batch_id}/attempt={attempt}")
        high = routed.agg(F.max("purchase_ts").alias("m")).first()["m"]
        top = max([t for t in (previous, high) if t is not None], default=None)
        spark.createDataFrame([(batch_id, top, attempt)], "batch long, high_water timestamp_ntz, attempt string").write.mode("append").parquet(marks)
        routed.unpersist()

    q = (
        orders.writeStream.option("checkpointLocation", f"{state}/checkpoints/late_orders")
        .foreachBatch(route)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if not _exists(spark, f"{state}/quarantine"):
        return spark.createDataFrame([], StructType(SHOP_ORDERS.fields + [StructField("purchase_ts", TimestampNTZType()), StructField("reason", StringType())]))
    return finished_attempts(spark, state, "quarantine")
