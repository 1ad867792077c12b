"""Typing, auditing, validating and cleaning the orders export.

Order times arrive as text.  :func:`orders_typed` parses all five of them,
:func:`null_counts` audits missing values after parsing and before anything
is dropped, :func:`order_validation` tags each raw row with the reasons it is
unusable, and :func:`clean_orders` keeps dated, delivered-or-shipped orders,
each distinct row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.times import parse_time
from shoplens.operators.orders import valid_status_orders
from shoplens.sources.checkpoints import materialize
from shoplens.sources.schemas import ORDER_TIME_COLUMNS


def orders_typed(orders: DataFrame) -> DataFrame:
    """Every row, with the five time texts parsed to ``timestamp_ntz`` (bad text becomes null)."""
    return orders.select(*[parse_time(c).alias(c) if c in ORDER_TIME_COLUMNS else F.col(c) for c in orders.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, one row per column in schema order; one pass over the data."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return wide.select(F.inline(F.array(*cells)))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names per table, counted by Spark, named from the schema."""
    frames = []
    for name, df in tables.items():
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tag_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw order row with ``valid`` and the ordered list of ``reasons`` it is unusable.

    The customer check is a left join against the distinct customer ids, so
    repeated customers never multiply orders.  Those ids are written out first, so
    that Spark can split a customer with very many orders in the join.
    """
    known = materialize(customers.select("customer_id").distinct()).withColumn("_known", F.lit(True))
    tagged = orders.join(known, "customer_id", "left")
    reasons = F.filter(
        F.array(
            F.when(parse_time("order_purchase_timestamp").isNull(), F.lit("bad_purchase_time")),
            F.when(F.col("_known").isNull(), F.lit("unknown_customer")),
            F.when(F.col("order_status").isNull(), F.lit("missing_status")),
        ),
        lambda r: r.isNotNull(),
    )
    return tagged.select(*orders.columns, (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def order_validation(tagged: DataFrame) -> DataFrame:
    """The validation view of :func:`tag_orders`: ids, raw purchase text, valid and reasons."""
    return tagged.select("order_id", "customer_id", "order_purchase_timestamp", "valid", "reasons")


def clean_orders(orders: DataFrame, statuses: tuple[str, ...] = ("delivered", "shipped")) -> DataFrame:
    """Parsed orders with a purchase time and a valid status, each distinct row once.

    Rows that differ only in how a time was written are equal after parsing.
    The status filter runs before the de-duplication shuffle.
    """
    typed = valid_status_orders(orders_typed(orders), statuses)
    return typed.where(F.col("order_purchase_timestamp").isNotNull()).dropDuplicates()
