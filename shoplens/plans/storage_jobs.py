"""Jobs that write: stored tables, the delivered-orders CLV export, cleaned files, validation tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from shoplens.operators import clv as clv_ops
from shoplens.operators import cleaning, segments
from shoplens.operators.clv import clv_by_state
from shoplens.plans.inputs import Exports
from shoplens.sources.checkpoints import materialize
from shoplens.sources import catalog
from shoplens.functions.times import TIME_PATTERN, parse_time, strict_time
from shoplens.sources.files import csv_export, csv_scan
from shoplens.sources.locations import run_folder, shared_root
from shoplens.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDER_REVIEWS, SHOP_ORDERS

# Stored table name -> (export it is loaded from, schema).
STORED_TABLES = {
    "orders": ("shop_orders", SHOP_ORDERS),
    "order_items": ("order_items", ORDER_ITEMS),
    "customers": ("customers", CUSTOMERS),
}


SCHEMAS = {table: schema for table, (_, schema) in STORED_TABLES.items()}
CSV_SCHEMAS = {"shop_orders": SHOP_ORDERS, "order_items": ORDER_ITEMS, "customers": CUSTOMERS, "order_reviews": ORDER_REVIEWS}
TYPED_ORDERS = StructType(
    [StructField(f.name, TimestampNTZType() if f.name == "order_purchase_timestamp" else f.dataType) for f in SHOP_ORDERS.fields]
)


def store_name(data_dir: str) -> str:
    """The start of the catalog names of one export folder's stored tables, tied to its address as given."""
    return f"shop_{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def store_folder(spark: SparkSession, data_dir: str) -> str:
    return f"{shared_root(spark)}/shoplens/tables/{store_name(data_dir)}"


def stored_database(spark: SparkSession, data_dir: str) -> str:
    """The catalog database that holds the three tables as of the latest finished load."""
    return catalog.register_tables(spark, store_name(data_dir), store_folder(spark, data_dir), SCHEMAS)


def _row_counts(spark: SparkSession, store: str) -> dict[str, int]:
    return {t: catalog.stored_table(spark, store, t, schema).count() for t, schema in SCHEMAS.items()}


def _load(spark: SparkSession, data_dir: str) -> None:
    ex = Exports(spark, data_dir)
    sources = {t: ex[source] for t, (source, _) in STORED_TABLES.items()}
    catalog.replace_tables(spark, store_folder(spark, data_dir), sources, SCHEMAS)


def load_tables_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates the typed tables and fills them from the exports only when all three are empty.

    All three are loaded or none: a load that stopped midway counts as not begun.
    Returns one row per table: rows found before, whether this run loaded, rows after.
    """
    store = store_folder(spark, data_dir)
    before = _row_counts(spark, store)
    load = not any(before.values())
    if load:
        _load(spark, data_dir)
    stored_database(spark, data_dir)
    after = _row_counts(spark, store) if load else before
    rows = [(t, before[t], load, after[t]) for t in STORED_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, loaded boolean, rows_after bigint")


def replace_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replaces the three stored tables together with the exports; returns the stored item lines."""
    _load(spark, data_dir)
    store = store_folder(spark, data_dir)
    stored_database(spark, data_dir)
    return catalog.stored_table(spark, store, "order_items", ORDER_ITEMS)


def stored_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three stored tables of an export folder, loading them first if they are empty."""
    load_tables_once(spark, data_dir)
    return {t: catalog.stored_table(spark, store_folder(spark, data_dir), t, schema) for t, schema in SCHEMAS.items()}


def delivered_clv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = stored_tables(spark, data_dir)
    return materialize(clv_ops.clv_delivered(t["orders"], t["order_items"], t["customers"]))


def clv_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """CLV over delivered orders with items, read from the stored tables, written as a CSV export."""
    clv = delivered_clv_table(spark, data_dir)
    csv_export(clv, run_folder(spark, "clv_delivered"))
    return clv


def clv_delivered_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv_by_state(delivered_clv_table(spark, data_dir), Exports(spark, data_dir).customers)


def delivered_clv_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments cut on delivered-orders CLV; the per-segment counts are written beside them."""
    segmented = materialize(segments.clv_segments(delivered_clv_table(spark, data_dir)))
    folder = run_folder(spark, "delivered_clv_segments")
    segments.segment_counts(segmented).write.mode("errorifexists").parquet(f"{folder}/segment_counts")
    return segmented


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits and cleans the three exports and writes cleaned CSV copies; returns the cleaned orders.

    Null counts are taken after the times are parsed and before any row is
    dropped; items and customers are only de-duplicated.
    """
    ex = Exports(spark, data_dir)
    folder = run_folder(spark, "clean_tables")
    typed = cleaning.orders_typed(ex.orders)
    csv_export(cleaning.null_counts(typed), f"{folder}/order_null_counts")
    cleaned = materialize(cleaning.clean_orders(ex.orders))
    csv_export(cleaned, f"{folder}/orders")
    csv_export(ex.items.dropDuplicates(), f"{folder}/order_items")
    csv_export(ex.customers.dropDuplicates(), f"{folder}/customers")
    return cleaned


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags raw orders, writes usable rows and a quarantine with reasons, returns every tagged row."""
    ex = Exports(spark, data_dir)
    tagged = materialize(cleaning.tag_orders(ex.orders, ex.customers))
    folder = run_folder(spark, "order_validation")
    tagged.where("valid").select(*ex.orders.columns).write.mode("errorifexists").parquet(f"{folder}/usable_orders")
    tagged.where(~F.col("valid")).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return cleaning.order_validation(tagged)


def load_csv_exports(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Loads ``{csv_dir}/{table}.csv`` of orders, items, customers and reviews into typed tables, all four or none.

    Returns the stored reviews; the others are in the same store.
    """
    store = store_folder(spark, csv_dir)
    tables = {name: csv_scan(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schema) for name, schema in CSV_SCHEMAS.items()}
    catalog.replace_tables(spark, store, tables, CSV_SCHEMAS)
    return catalog.stored_table(spark, store, "order_reviews", ORDER_REVIEWS)


def strict_orders_store(spark: SparkSession, data_dir: str) -> str:
    """The folder of the orders that :func:`strict_order_load` accepted for an export folder."""
    return f"{store_folder(spark, data_dir)}_strict_orders"


def strict_order_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the orders with typed purchase times only if every purchase text can be read.

    Returns each bad text as written, with the number of rows that carry it; no rows
    mean that the load was accepted.  A null or empty text is allowed and stays null.
    The load itself turns text into times strictly, so a text that went bad since it was
    judged stops the load before it takes effect.
    """
    orders = Exports(spark, data_dir).orders
    text = F.col("order_purchase_timestamp")
    bad = orders.where((text != "") & parse_time(text).isNull()).groupBy(text.alias("purchase_text"))
    bad = materialize(bad.agg(F.count(F.lit(1)).alias("order_rows")))
    if bad.isEmpty():
        trimmed = F.trim(text)
        checked = F.when(trimmed.rlike(TIME_PATTERN), trimmed).otherwise(F.raise_error(F.concat(F.lit("no time: "), text)))
        typed = orders.withColumn("order_purchase_timestamp", F.when(text != "", strict_time(checked)))
        catalog.replace_tables(spark, strict_orders_store(spark, data_dir), {"orders": typed}, {"orders": TYPED_ORDERS})
    return bad
