"""Audits over all export tables: keys without a match, and figures of every numeric column."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shoplens.operators.quantiles import exact_quantiles

# Referring table, its column, and the table it refers to by the column of the same name.
LINKS = [
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_payments", "order_id", "shop_orders"),
    ("order_reviews", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("products", "product_category_name", "category_names"),
]


def dangling_keys(tables: dict[str, DataFrame], links: list[tuple[str, str, str]] = LINKS) -> DataFrame:
    """Per link: rows of the referring table, those with a null key, those whose key the target lacks, and such keys.

    Rows are counted per key before the targets are looked up, so a key on very many
    rows is one row by then.  Keys match exactly.
    """

    def audit(source: str, column: str, target: str) -> DataFrame:
        keys = tables[source].groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        known = tables[target].select(F.col(column).alias("_key")).distinct().withColumn("_known", F.lit(True))
        dangling = F.col("_key").isNotNull() & F.col("_known").isNull()

        def rows(condition) -> F.Column:
            return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

        return keys.join(known, "_key", "left").agg(
            F.lit(f"{source}.{column}").alias("link"),
            F.lit(target).alias("target"),
            rows(F.lit(True)).alias("row_count"),
            rows(F.col("_key").isNull()).alias("null_rows"),
            rows(dangling).alias("dangling_rows"),
            F.count_if(dangling).alias("dangling_keys"),
        )

    return functools.reduce(DataFrame.union, [audit(*link) for link in links])


def numeric_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Counts, range, mean, deviation and exact median of every column whose type is numeric.

    The columns come from the tables' own schemas.  One aggregation per table gives all
    but the medians; those of all columns of all tables are found together, in shared
    passes that never gather a column in one task.  NaN counts as null.
    """
    profiles, values = [], []
    for table, df in tables.items():
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        if not columns:
            continue
        numbers = df.select(*[F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None)).alias(f"_{i}") for i, c in enumerate(columns)])
        figures = []
        for i, name in enumerate(columns):
            x = F.col(f"_{i}")
            figures.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.count(x).alias("value_count"),
                    F.count_if(x.isNull()).alias("null_count"),
                    F.min(x).alias("min_value"),
                    F.max(x).alias("max_value"),
                    F.avg(x).alias("mean_value"),
                    F.stddev_samp(x).alias("stddev_value"),
                )
            )
        profiles.append(numbers.agg(F.array(*figures).alias("_all")).select(F.lit(table).alias("table_name"), F.inline("_all")))
        pairs = [F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").alias("value")) for i, name in enumerate(columns)]
        values.append(numbers.select(F.lit(table).alias("table_name"), F.inline(F.array(*pairs))))
    medians = exact_quantiles(functools.reduce(DataFrame.union, values), "value", (0.5,), by=("table_name", "column_name"))
    # One row for each column: small enough to send to every task.
    medians = medians.select("table_name", "column_name", F.col("cut").alias("median_value"))
    return functools.reduce(DataFrame.union, profiles).join(F.broadcast(medians), ["table_name", "column_name"], "left")
