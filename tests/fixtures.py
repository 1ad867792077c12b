"""Small hand-built tables with the awkward cases: repeats, null prices, unknown customers, short spans.

All ids, states and amounts are made up for the tests.
"""

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import CUSTOMERS, ORDER_ITEMS, SHOP_ORDERS


def _rows(schema, rows):
    names = schema.fieldNames()
    return [tuple(r.get(n) for n in names) for r in rows]


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    customers = [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c2", "customer_unique_id": "u2", "customer_state": "RJ"},
        {"customer_id": "c3", "customer_unique_id": "u3", "customer_state": "MG"},
        {"customer_id": "c4", "customer_unique_id": "u1", "customer_state": "SP"},
        {"customer_id": "c5", "customer_unique_id": "u5", "customer_state": "PR"},
        {"customer_id": "c6", "customer_unique_id": "u6", "customer_state": "RS"},
        {"customer_id": "c7", "customer_unique_id": "u7", "customer_state": None},
        {"customer_id": "c7", "customer_unique_id": "u7", "customer_state": None},
    ]
    orders = [
        ("o1", "c1", "delivered", "2017-01-01 10:00:00"),
        ("o2", "c1", "delivered", "2018-01-01 10:00:00"),
        ("o3", "c2", "delivered", "2017-03-01 23:00:00"),
        ("o4", "c2", "shipped", " 2017-03-03T01:00:00 "),
        ("o5", "c3", "delivered", "2017-05-01 12:00:00"),
        ("o6", "c3", "canceled", "2017-07-13"),
        ("o7", "c4", "delivered", "2017-06-01 09:00:00"),
        ("o7", "c4", "delivered", "2017-06-01 09:00:00"),
        ("o8", "c5", "canceled", "2017-08-01 00:00:00"),
        ("o9", "c7", "delivered", "2017-09-01 00:00:00"),
        ("o10", "c9", "delivered", "not-a-date"),
        ("o11", "c1", "Delivered", "2017-02-31 00:00:00"),
    ]
    orders = [
        {"order_id": o, "customer_id": c, "order_status": s, "order_purchase_timestamp": t, "order_estimated_delivery_date": "2018-12-31"}
        for o, c, s, t in orders
    ]
    items = [
        ("o1", 1, 100.00),
        ("o1", 2, 50.00),
        ("o1", 2, 50.00),
        ("o2", 1, 150.00),
        ("o3", 1, 20.00),
        ("o4", 1, 40.00),
        ("o5", 1, 80.00),
        ("o7", 1, 10.00),
        ("o9", 1, None),
        ("o99", 1, 999.00),
    ]
    items = [{"order_id": o, "order_item_id": i, "price": p, "freight_value": 9.0, "product_id": "p", "seller_id": "s"} for o, i, p in items]
    return {
        "customers": spark.createDataFrame(_rows(CUSTOMERS, customers), CUSTOMERS),
        "orders": spark.createDataFrame(_rows(SHOP_ORDERS, orders), SHOP_ORDERS),
        "items": spark.createDataFrame(_rows(ORDER_ITEMS, items), ORDER_ITEMS),
    }
