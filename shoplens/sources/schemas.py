"""Explicit schemas of the marketplace exports.

Every column is nullable.  Times stay text as the source sends them; they are
parsed by :func:`shoplens.functions.times.parse_time` where a job needs them.
"""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, D = StringType(), LongType(), DoubleType()

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

SHOP_ORDERS = _schema(("order_id", S), ("customer_id", S), ("order_status", S), *((c, S) for c in ORDER_TIME_COLUMNS))

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", L),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", S),
    ("price", D),
    ("freight_value", D),
)

CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", L),
    ("customer_city", S),
    ("customer_state", S),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", L),
    ("payment_type", S),
    ("payment_installments", L),
    ("payment_value", D),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", L),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", S),
    ("review_answer_timestamp", S),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_length", L),
    ("product_description_length", L),
    ("product_photos_qty", L),
    ("product_weight_g", L),
    ("product_length_cm", L),
    ("product_height_cm", L),
    ("product_width_cm", L),
)

SELLERS = _schema(("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S))

CATEGORY_NAMES = _schema(("product_category_name", S), ("product_category_name_english", S))
ORDER_FEED = _schema(
    ("message_id", L),
    ("order_id", S),
    ("order_version", L),
    ("order_status", S),
    ("order_purchase_timestamp", S),
    ("arrived_at_ms", L),
)

SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_names": CATEGORY_NAMES,
    "order_feed": ORDER_FEED,
}
