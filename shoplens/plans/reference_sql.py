"""Reference SQL for the jobs, in DuckDB's dialect, over views named after the exports.

Each constant states what one job returns in plain SQL, so the Spark plans can
be tested against an independent engine on small tables.  The SQL follows the
definitions, not the Spark plans: it joins at item level, uses exact
``quantile_cont`` and plain ``count(DISTINCT ...)``.
"""

from pyspark.sql.types import NumericType

from shoplens.operators.audits import LINKS
from shoplens.sources.schemas import SCHEMAS

# Usable time: trimmed text of a date, optionally with a 24-hour clock time, naming a real time.
_T = (
    "CASE WHEN regexp_full_match(trim({x}), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') "
    "THEN try_cast(trim({x}) AS TIMESTAMP) END"
)


def _t(col: str) -> str:
    return _T.format(x=col)


_ITEM_TOTALS = """
item_totals AS (
  SELECT order_id, coalesce(sum(price::DECIMAL(28,6)), 0) AS revenue, count(*) AS item_count
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)"""

_CLV_COLUMNS = """
  SELECT customer_id, total_revenue, order_count,
         total_revenue / order_count AS avg_order_value,
         active_years,
         order_count / active_years AS purchase_frequency_per_year,
         (total_revenue / order_count) * (order_count / active_years) * 3 * 0.6 AS clv
  FROM (
    SELECT customer_id, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue, count(*) AS order_count,
           (CASE WHEN date_sub('day', min(ts), max(ts)) = 0 THEN 1
                 ELSE date_sub('day', min(ts), max(ts)) END)::DOUBLE / 365.0 AS active_years,
           bool_or(has_items) AS has_items
    FROM order_rows GROUP BY customer_id
  ) WHERE has_items"""

CLV_ALL_ORDERS_CTE = f"""
heads AS (
  SELECT order_id, customer_id, min({_t('order_purchase_timestamp')}) AS ts
  FROM shop_orders GROUP BY order_id, customer_id
),{_ITEM_TOTALS},
order_rows AS (
  SELECT h.customer_id, h.ts, t.revenue, t.order_id IS NOT NULL AS has_items
  FROM heads h LEFT JOIN item_totals t ON h.order_id = t.order_id
  WHERE h.customer_id IN (SELECT customer_id FROM customers)
),
clv AS ({_CLV_COLUMNS}
)"""

CLV_DELIVERED_CTE = f"""
heads AS (
  SELECT order_id, customer_id, min({_t('order_purchase_timestamp')}) AS ts,
         bool_or(coalesce(order_status = 'delivered', false)) AS delivered
  FROM shop_orders GROUP BY order_id, customer_id
),{_ITEM_TOTALS},
order_rows AS (
  SELECT h.customer_id, h.ts, t.revenue, true AS has_items
  FROM heads h JOIN item_totals t ON h.order_id = t.order_id
  WHERE h.delivered AND h.customer_id IN (SELECT customer_id FROM customers)
),
clv AS ({_CLV_COLUMNS}
)"""

CLV_ALL_ORDERS_SQL = f"WITH {CLV_ALL_ORDERS_CTE}\nSELECT * FROM clv"

CLV_DELIVERED_SQL = f"WITH {CLV_DELIVERED_CTE}\nSELECT * FROM clv"

AVERAGE_CLV_SQL = f"WITH {CLV_ALL_ORDERS_CTE}\nSELECT avg(clv) AS avg_clv, count(clv) AS customer_count FROM clv"

TOP_CUSTOMERS_BY_CLV_SQL = f"""WITH {CLV_ALL_ORDERS_CTE}
SELECT row_number() OVER (ORDER BY clv DESC NULLS LAST, customer_id)::INTEGER AS rank, customer_id, clv
FROM clv ORDER BY clv DESC NULLS LAST, customer_id LIMIT 5"""

_SEGMENTS = """
cuts AS (SELECT quantile_cont(clv, 0.33) AS c1, quantile_cont(clv, 0.66) AS c2 FROM clv),
segs AS (
  SELECT customer_id, clv,
         CASE WHEN clv <= c1 THEN 'Low CLV' WHEN clv <= c2 THEN 'Medium CLV' ELSE 'High CLV' END AS clv_segment
  FROM clv, cuts
)"""

CLV_SEGMENTS_SQL = f"WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}\nSELECT * FROM segs"

DELIVERED_CLV_SEGMENTS_SQL = f"WITH {CLV_DELIVERED_CTE},{_SEGMENTS}\nSELECT * FROM segs"

CLV_QUANTILES_SQL = f"""WITH {CLV_ALL_ORDERS_CTE}
SELECT 0.33::DOUBLE AS probability, quantile_cont(clv, 0.33) AS cut FROM clv
UNION ALL
SELECT 0.66::DOUBLE AS probability, quantile_cont(clv, 0.66) AS cut FROM clv"""

SEGMENT_COUNTS_SQL = f"WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}\nSELECT clv_segment, count(*) AS customer_count FROM segs GROUP BY 1"

_ROUND2 = "round_even({x} * 100, 0) / 100"

SEGMENT_SUMMARY_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}
SELECT s.clv_segment,
       {_ROUND2.format(x='avg(c.order_count)')} AS avg_order_count,
       {_ROUND2.format(x='avg(c.avg_order_value)')} AS avg_order_value,
       {_ROUND2.format(x='avg(c.active_years)')} AS avg_active_years,
       {_ROUND2.format(x='avg(c.clv)')} AS avg_clv,
       count(c.clv) AS customer_count
FROM segs s JOIN clv c USING (customer_id) GROUP BY s.clv_segment"""

_CUSTOMER_ROWS = "cust AS (SELECT DISTINCT * FROM customers)"

CLV_BY_STATE_SQL = f"""WITH {CLV_ALL_ORDERS_CTE}, {_CUSTOMER_ROWS},
per_state AS (
  SELECT customer_state, avg(clv) AS avg_clv, count(*) AS customer_count
  FROM clv JOIN cust USING (customer_id) WHERE customer_state IS NOT NULL GROUP BY 1
)
SELECT customer_state, avg_clv, customer_count,
       row_number() OVER (ORDER BY avg_clv DESC NULLS LAST, customer_state)::INTEGER AS rank
FROM per_state"""

CLV_DELIVERED_BY_STATE_SQL = CLV_BY_STATE_SQL.replace(CLV_ALL_ORDERS_CTE, CLV_DELIVERED_CTE)

CLV_WITH_CUSTOMERS_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}, {_CUSTOMER_ROWS}
SELECT customer_id, clv, clv_segment, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM segs JOIN cust USING (customer_id)"""

SEGMENT_STATE_COUNTS_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}, {_CUSTOMER_ROWS},
pairs AS (
  SELECT clv_segment, customer_state, count(*) AS customer_count
  FROM segs JOIN cust USING (customer_id) GROUP BY ALL
)
SELECT clv_segment, customer_state, customer_count,
       customer_count / sum(customer_count) OVER (PARTITION BY customer_state) AS share_of_state
FROM pairs"""

CLV_BY_PERSON_SQL = f"""WITH
heads AS (
  SELECT order_id, customer_id, min({_t('order_purchase_timestamp')}) AS ts
  FROM shop_orders GROUP BY order_id, customer_id
),{_ITEM_TOTALS}, {_CUSTOMER_ROWS},
order_rows AS (
  SELECT c.customer_unique_id AS customer_id, h.customer_id AS cid, h.ts, t.revenue, t.order_id IS NOT NULL AS has_items
  FROM heads h LEFT JOIN item_totals t ON h.order_id = t.order_id JOIN cust c ON c.customer_id = h.customer_id
),
ids AS (SELECT customer_id, count(DISTINCT cid) AS customer_ids FROM order_rows GROUP BY 1),
clv AS ({_CLV_COLUMNS}
)
SELECT clv.customer_id AS customer_unique_id, ids.customer_ids, total_revenue, order_count, avg_order_value,
       active_years, purchase_frequency_per_year, clv
FROM clv JOIN ids USING (customer_id)"""

CLV_HISTOGRAM_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},
v AS (SELECT clv AS x FROM clv WHERE clv IS NOT NULL),
r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
),
b AS (
  SELECT bin::INTEGER AS bin, lo + (bin - 1) * ((hi - lo) / 50.0) AS bin_start, lo + bin * ((hi - lo) / 50.0) AS bin_end, hi
  FROM r, range(1, 51) t(bin)
)
SELECT bin, bin_start, bin_end,
       (SELECT count(*) FROM v WHERE x >= bin_start AND (x < bin_end OR (bin = 50 AND x <= hi))) AS customer_count
FROM b"""

CLV_DENSITY_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},
v AS (SELECT clv AS x FROM clv WHERE clv IS NOT NULL),
s AS (
  SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
  FROM v HAVING count(*) >= 2 AND stddev_samp(x) > 0
),
g AS (
  SELECT i::INTEGER AS point_index, CASE WHEN i = 199 THEN hi ELSE lo + i * ((hi - lo) / 199.0) END AS point, h
  FROM s, range(0, 200) t(i)
)
SELECT point_index, point, avg(exp(-pow((point - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM g, v GROUP BY point_index, point"""

_BOX = """
  SELECT {keys} count(*) AS customer_count,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v {group}"""

CLV_BOX_STATS_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},
v AS (SELECT clv AS x FROM clv WHERE clv IS NOT NULL),
q AS ({_BOX.format(keys='', group='')}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT q1, median, q3,
       (SELECT min(x) FROM v WHERE x >= lf) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= hf) AS upper_whisker,
       (SELECT count(*) FROM v WHERE x < lf OR x > hf) AS outlier_count
FROM f"""

CLV_OUTLIERS_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},
q AS (SELECT quantile_cont(clv, 0.25) AS q1, quantile_cont(clv, 0.75) AS q3 FROM clv),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT customer_id, clv, CASE WHEN clv < lf THEN 'low' ELSE 'high' END AS side
FROM clv, f WHERE clv < lf OR clv > hf"""

SEGMENT_BOX_STATS_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS},
v AS (SELECT clv_segment, clv AS x FROM segs WHERE clv IS NOT NULL),
q AS ({_BOX.format(keys='clv_segment,', group='GROUP BY clv_segment')}),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.clv_segment, customer_count, q1, median, q3,
       min(x) FILTER (WHERE x >= lf) AS lower_whisker,
       max(x) FILTER (WHERE x <= hf) AS upper_whisker,
       count(*) FILTER (WHERE x < lf OR x > hf) AS outlier_count
FROM f JOIN v USING (clv_segment)
GROUP BY f.clv_segment, customer_count, q1, median, q3"""

_NUMERIC = ["total_revenue", "order_count", "avg_order_value", "active_years", "purchase_frequency_per_year", "clv"]


def _corr(a: str, b: str) -> str:
    value = f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END"
    if a == b:
        return f"CASE WHEN ({value}) IS NULL THEN NULL ELSE 1.0 END"
    return value


CORRELATION_MATRIX_SQL = f"WITH {CLV_ALL_ORDERS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS row_column, '{b}' AS col_column, ({_corr(a, b)})::DOUBLE AS corr FROM clv"
    for a in _NUMERIC
    for b in _NUMERIC
)

CLV_DRIVERS_SQL = (
    f"WITH {CLV_ALL_ORDERS_CTE},\nc AS (\n"
    + "\nUNION ALL\n".join(f"SELECT '{a}' AS feature, ({_corr('clv', a)})::DOUBLE AS corr FROM clv" for a in _NUMERIC)
    + "\n)\nSELECT row_number() OVER (ORDER BY corr DESC NULLS LAST, feature)::INTEGER AS rank, feature, corr FROM c"
)

_DISTINCT_ITEMS = "items AS (SELECT DISTINCT * FROM order_items)"

ORDER_REVENUE_SQL = f"""WITH {_ITEM_TOTALS.strip()}
SELECT order_id, revenue::DOUBLE AS order_revenue, item_count FROM item_totals"""

ORDERS_WITH_REVENUE_SQL = f"""WITH {_ITEM_TOTALS.strip()}
SELECT o.order_id, o.customer_id, t.revenue::DOUBLE AS order_revenue
FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o JOIN item_totals t USING (order_id)"""

CUSTOMER_REVENUE_SQL = f"""WITH {_ITEM_TOTALS.strip()}
SELECT o.customer_id, sum(t.revenue)::DOUBLE AS total_revenue, count(*) AS orders_with_items
FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o JOIN item_totals t USING (order_id)
GROUP BY o.customer_id"""

ORDER_COUNT_PER_CUSTOMER_SQL = """SELECT customer_id, count(DISTINCT order_id) AS order_count FROM shop_orders GROUP BY 1"""

DELIVERED_ORDER_LINES_SQL = """SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
       o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
       i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value,
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
FROM shop_orders o JOIN order_items i ON o.order_id = i.order_id JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_status = 'delivered'"""

ORDER_LINES_SQL = DELIVERED_ORDER_LINES_SQL.replace("\nWHERE o.order_status = 'delivered'", "")

DELIVERED_ORDER_COUNT_SQL = f"""WITH lines AS ({DELIVERED_ORDER_LINES_SQL})
SELECT customer_id, count(DISTINCT order_id) AS order_count FROM lines GROUP BY 1"""

PREVIEW_DELIVERED_LINES_SQL = f"""WITH lines AS ({DELIVERED_ORDER_LINES_SQL})
SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, order_item_id NULLS FIRST, product_id NULLS FIRST,
         seller_id NULLS FIRST, price NULLS FIRST, freight_value NULLS FIRST, shipping_limit_date NULLS FIRST,
         customer_id NULLS FIRST)::INTEGER AS position,
       order_id, order_item_id, customer_id, price, freight_value
FROM lines
ORDER BY position LIMIT 5"""

PURCHASE_SPAN_SQL = f"""WITH s AS (
  SELECT customer_id, min({_t('order_purchase_timestamp')}) AS first_purchase,
         max({_t('order_purchase_timestamp')}) AS last_purchase
  FROM shop_orders GROUP BY 1
)
SELECT customer_id, first_purchase, last_purchase, date_sub('day', first_purchase, last_purchase) AS active_days,
       (CASE WHEN date_sub('day', first_purchase, last_purchase) = 0 THEN 1
             ELSE date_sub('day', first_purchase, last_purchase) END)::DOUBLE / 365.0 AS active_years
FROM s"""

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"

VALID_STATUS_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status IN ('delivered', 'shipped')"

DISTINCT_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

_RATES = """
  {num}::DOUBLE / NULLIF({den}, 0) * 100"""

ORDER_FUNNEL_SQL = """WITH c AS (
  SELECT (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
         (SELECT count(DISTINCT order_id) FROM shop_orders) AS total_orders,
         (SELECT count(DISTINCT order_id) FROM shop_orders WHERE order_status = 'delivered') AS delivered_orders
)
SELECT total_customers, total_orders, delivered_orders,
       total_orders::DOUBLE / NULLIF(total_customers, 0) * 100 AS order_rate,
       delivered_orders::DOUBLE / NULLIF(total_orders, 0) * 100 AS delivery_rate
FROM c"""

ORDER_FUNNEL_BY_STATE_SQL = """WITH st AS (
  SELECT DISTINCT customer_id, customer_state FROM customers WHERE customer_state IS NOT NULL
),
cust AS (SELECT customer_state, count(DISTINCT customer_id) AS customers FROM st GROUP BY 1),
flags AS (SELECT order_id, bool_or(coalesce(order_status = 'delivered', false)) AS delivered FROM shop_orders GROUP BY 1),
ords AS (
  SELECT st.customer_state, count(DISTINCT o.order_id) AS orders,
         count(DISTINCT o.order_id) FILTER (WHERE f.delivered) AS delivered
  FROM (SELECT DISTINCT order_id, customer_id FROM shop_orders) o
  JOIN st USING (customer_id) JOIN flags f USING (order_id)
  GROUP BY 1
)
SELECT customer_state, customers, coalesce(orders, 0) AS orders, coalesce(delivered, 0) AS delivered,
       coalesce(orders, 0)::DOUBLE / NULLIF(customers, 0) * 100 AS order_rate,
       coalesce(delivered, 0)::DOUBLE / NULLIF(coalesce(orders, 0), 0) * 100 AS delivery_rate
FROM cust LEFT JOIN ords USING (customer_state)"""

_ORDER_DAYS = f"""
od AS (
  SELECT order_id, min({_t('order_purchase_timestamp')}) AS ts,
         bool_or(coalesce(order_status = 'delivered', false)) AS delivered
  FROM shop_orders GROUP BY 1 HAVING min({_t('order_purchase_timestamp')}) IS NOT NULL
)"""

MONTHLY_ORDERS_REVENUE_SQL = f"""WITH {_ORDER_DAYS.strip()},{_ITEM_TOTALS}
SELECT date_trunc('month', ts)::DATE AS month, count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM od LEFT JOIN item_totals USING (order_id) GROUP BY 1"""

DAILY_REVENUE_SQL = f"""WITH {_ORDER_DAYS.strip()},{_ITEM_TOTALS}
SELECT ts::DATE AS day, count(*) AS orders, coalesce(sum(item_count), 0)::BIGINT AS items,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue
FROM od LEFT JOIN item_totals USING (order_id) GROUP BY 1"""

CATEGORY_REVENUE_SQL = f"""WITH {_DISTINCT_ITEMS},
cats AS (
  SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
  FROM products p LEFT JOIN category_names n USING (product_category_name)
),
per AS (
  SELECT category, coalesce(sum(price::DECIMAL(28,6)), 0)::DOUBLE AS revenue,
         coalesce(sum(freight_value::DECIMAL(28,6)), 0)::DOUBLE AS freight,
         count(*) AS items, count(DISTINCT order_id) AS orders
  FROM items JOIN cats USING (product_id) GROUP BY category
)
SELECT *, row_number() OVER (ORDER BY revenue DESC, category NULLS LAST)::INTEGER AS rank FROM per"""

SELLER_REVENUE_RANKING_SQL = f"""WITH {_DISTINCT_ITEMS},
per AS (
  SELECT seller_id, coalesce(sum(price::DECIMAL(28,6)), 0) AS rev, count(*) AS items, count(DISTINCT order_id) AS orders
  FROM items GROUP BY seller_id
)
SELECT per.seller_id, s.seller_state, rev::DOUBLE AS revenue, items, orders,
       rev::DOUBLE / NULLIF((SELECT sum(rev) FROM per)::DOUBLE, 0) AS share,
       row_number() OVER (ORDER BY rev::DOUBLE DESC, per.seller_id)::INTEGER AS rank
FROM per LEFT JOIN sellers s USING (seller_id)"""

PAYMENT_RECONCILIATION_SQL = """WITH
p AS (
  SELECT order_id, coalesce(sum(payment_value::DECIMAL(28,6)), 0) AS paid, count(*) AS payments
  FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1
),
b AS (
  SELECT order_id, coalesce(sum(price::DECIMAL(28,6)), 0) + coalesce(sum(freight_value::DECIMAL(28,6)), 0) AS billed
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1
)
SELECT coalesce(p.order_id, b.order_id) AS order_id,
       coalesce(paid, 0)::DOUBLE AS paid, coalesce(billed, 0)::DOUBLE AS billed,
       (coalesce(paid, 0) - coalesce(billed, 0))::DOUBLE AS difference,
       coalesce(payments, 0) AS payments,
       CASE WHEN b.order_id IS NULL THEN 'no_items' WHEN p.order_id IS NULL THEN 'no_payment'
            WHEN abs(coalesce(paid, 0) - coalesce(billed, 0)) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM p FULL OUTER JOIN b ON p.order_id = b.order_id"""

REVIEW_SCORE_BY_SEGMENT_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}
SELECT s.clv_segment, count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END)::DOUBLE AS low_share
FROM order_reviews r
JOIN (SELECT DISTINCT order_id, customer_id FROM shop_orders) o USING (order_id)
JOIN segs s USING (customer_id)
WHERE r.review_score IS NOT NULL
GROUP BY s.clv_segment"""

DELIVERY_DELAY_BY_STATE_SQL = f"""WITH d AS (
  SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered'
),
t AS (
  SELECT customer_id, {_t('order_delivered_customer_date')} AS dd, {_t('order_estimated_delivery_date')} AS ed FROM d
),
st AS (SELECT DISTINCT customer_id, customer_state FROM customers WHERE customer_state IS NOT NULL)
SELECT customer_state, count(*) AS orders, avg(date_sub('day', ed, dd)) AS avg_delay_days,
       avg(CASE WHEN dd > ed THEN 1.0 ELSE 0.0 END)::DOUBLE AS late_share
FROM t JOIN st USING (customer_id) WHERE dd IS NOT NULL AND ed IS NOT NULL GROUP BY 1"""

ORDERS_TYPED_SQL = f"""SELECT order_id, customer_id, order_status,
       {_t('order_purchase_timestamp')} AS order_purchase_timestamp,
       {_t('order_approved_at')} AS order_approved_at,
       {_t('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {_t('order_delivered_customer_date')} AS order_delivered_customer_date,
       {_t('order_estimated_delivery_date')} AS order_estimated_delivery_date
FROM shop_orders"""

_ORDER_COLS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]

ORDER_NULL_COUNTS_SQL = f"WITH typed AS ({ORDERS_TYPED_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM typed" for c in _ORDER_COLS
)

ORDER_VALIDATION_SQL = f"""WITH known AS (SELECT DISTINCT customer_id FROM customers)
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
       len(r) = 0 AS valid, r AS reasons
FROM (
  SELECT o.*, list_filter([
      CASE WHEN {_t('o.order_purchase_timestamp')} IS NULL THEN 'bad_purchase_time' END,
      CASE WHEN k.customer_id IS NULL THEN 'unknown_customer' END,
      CASE WHEN o.order_status IS NULL THEN 'missing_status' END], lambda x: x IS NOT NULL) AS r
  FROM shop_orders o LEFT JOIN known k ON o.customer_id = k.customer_id
) o"""

CLEAN_TABLES_SQL = f"""WITH typed AS ({ORDERS_TYPED_SQL})
SELECT DISTINCT * FROM typed
WHERE order_purchase_timestamp IS NOT NULL AND order_status IN ('delivered', 'shipped')"""

TABLE_PROFILE_SQL = """SELECT 'shop_orders' AS table_name, count(*) AS row_count, 8 AS column_count,
       ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
        'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date'] AS column_names
FROM shop_orders
UNION ALL
SELECT 'order_items', count(*), 7,
       ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date', 'price', 'freight_value']
FROM order_items
UNION ALL
SELECT 'customers', count(*), 5,
       ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']
FROM customers"""

SEGMENT_LABEL_CODES_SQL = f"""WITH {CLV_ALL_ORDERS_CTE},{_SEGMENTS}
SELECT customer_id, clv_segment, (dense_rank() OVER (ORDER BY clv_segment) - 1)::INTEGER AS label_code FROM segs"""

CLV_TRAIN_TEST_SPLIT_SQL = f"""WITH {CLV_ALL_ORDERS_CTE}
SELECT customer_id, ('0x' || substr(md5('42:' || customer_id), 1, 8))::UBIGINT % 100 < 30 AS is_test FROM clv"""

ORDER_DEDUP_SQL = "SELECT DISTINCT * FROM shop_orders"

PAYMENT_TYPE_SUMMARY_SQL = """WITH p AS (SELECT DISTINCT * FROM order_payments),
t AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
         coalesce(sum(payment_value::DECIMAL(28,6)), 0) AS v, sum(payment_installments) AS inst
  FROM p GROUP BY 1
)
SELECT payment_type, payments, orders, v::DOUBLE AS total_value, inst / payments AS avg_installments,
       v::DOUBLE / NULLIF((SELECT sum(v) FROM t)::DOUBLE, 0) AS value_share
FROM t"""

_PERSON_ORDERS = f"""
heads AS (
  SELECT order_id, customer_id, min({_t('order_purchase_timestamp')}) AS ts
  FROM shop_orders GROUP BY order_id, customer_id
),{_ITEM_TOTALS}, {_CUSTOMER_ROWS},
po AS (
  SELECT c.customer_unique_id, h.order_id, h.ts, coalesce(t.revenue, 0) AS revenue
  FROM heads h LEFT JOIN item_totals t ON h.order_id = t.order_id JOIN cust c ON c.customer_id = h.customer_id
  WHERE h.ts IS NOT NULL
)"""

CUSTOMER_RFM_SQL = f"""WITH {_PERSON_ORDERS.strip()},
pp AS (
  SELECT customer_unique_id, max(ts) AS last_ts, count(*) AS frequency, sum(revenue)::DOUBLE AS monetary
  FROM po GROUP BY 1
),
m AS (
  SELECT customer_unique_id, date_sub('day', last_ts, (SELECT max(last_ts) FROM pp)) AS recency_days, frequency, monetary
  FROM pp
),
q AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS rq, quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS fq,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS mq
  FROM m
),
s AS (
  SELECT customer_unique_id, recency_days, frequency, monetary,
         (5 - len(list_filter(rq, lambda c: recency_days > c)))::INTEGER AS r_score,
         (1 + len(list_filter(fq, lambda c: frequency > c)))::INTEGER AS f_score,
         (1 + len(list_filter(mq, lambda c: monetary > c)))::INTEGER AS m_score
  FROM m, q
)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_cell FROM s"""

COHORT_RETENTION_SQL = f"""WITH {_PERSON_ORDERS.strip()},
pm AS (SELECT DISTINCT customer_unique_id, date_trunc('month', ts)::DATE AS month FROM po),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, pm.month)::INTEGER AS months_since, count(*) AS active_persons
  FROM pm JOIN c USING (customer_unique_id) GROUP BY 1, 2
)
SELECT a.cohort_month, months_since, active_persons, cohort_size, active_persons / cohort_size AS retention
FROM a JOIN sz USING (cohort_month)"""


COHORT_LIFETIME_VALUE_SQL = f"""WITH {_PERSON_ORDERS.strip()},
c AS (SELECT customer_unique_id, date_trunc('month', min(ts))::DATE AS cohort_month FROM po GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS persons FROM c GROUP BY 1),
grid AS (
  SELECT cohort_month, persons,
         unnest(range(date_diff('month', cohort_month, (SELECT max(ts) FROM po)::DATE) + 1))::INTEGER AS months_since FROM sz
),
earned AS (
  SELECT cohort_month, date_diff('month', cohort_month, ts::DATE)::INTEGER AS months_since, sum(revenue) AS revenue
  FROM po JOIN c USING (customer_unique_id) GROUP BY 1, 2
),
f AS (SELECT g.*, coalesce(e.revenue, 0) AS revenue FROM grid g LEFT JOIN earned e USING (cohort_month, months_since))
SELECT cohort_month, months_since, persons, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER w)::DOUBLE AS cumulative_revenue, (sum(revenue) OVER w)::DOUBLE / persons AS value_per_person
FROM f WINDOW w AS (PARTITION BY cohort_month ORDER BY months_since)"""

ORDER_STAGE_FUNNEL_SQL = f"""WITH t AS (
  SELECT order_id, min({_t('order_purchase_timestamp')}) AS t1, min({_t('order_approved_at')}) AS t2,
         min({_t('order_delivered_carrier_date')}) AS t3, min({_t('order_delivered_customer_date')}) AS t4
  FROM shop_orders GROUP BY order_id
),
s AS (
  SELECT 1 AS stage_no, 'purchased' AS stage, count(coalesce(t1, t2, t3, t4)) AS orders, NULL AS m, NULL AS p FROM t
  UNION ALL SELECT 2, 'approved', count(coalesce(t2, t3, t4)), quantile_cont(epoch(t2) - epoch(t1), 0.5), quantile_cont(epoch(t2) - epoch(t1), 0.9) FROM t
  UNION ALL SELECT 3, 'shipped', count(coalesce(t3, t4)), quantile_cont(epoch(t3) - epoch(t2), 0.5), quantile_cont(epoch(t3) - epoch(t2), 0.9) FROM t
  UNION ALL SELECT 4, 'delivered', count(t4), quantile_cont(epoch(t4) - epoch(t3), 0.5), quantile_cont(epoch(t4) - epoch(t3), 0.9) FROM t
)
SELECT stage_no, stage, orders, orders / nullif(lag(orders) OVER (ORDER BY stage_no), 0) * 100 AS step_rate,
       m / 3600 AS median_hours, p / 3600 AS p90_hours FROM s"""

ORDER_STATUS_BY_DAY_SQL = """WITH m AS (
  SELECT DISTINCT *, (DATE '1970-01-01' + (arrived_at_ms // 86400000)::INTEGER)::DATE AS day FROM order_feed WHERE order_status IS NOT NULL
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM m),
standing AS (
  SELECT d.day, m.order_id, arg_max(order_status, (order_version, arrived_at_ms, message_id)) AS order_status
  FROM days d JOIN m ON m.day <= d.day GROUP BY 1, 2
),
n AS (SELECT day, order_status, count(*) AS orders FROM standing GROUP BY 1, 2)
SELECT d.day, s.order_status, coalesce(n.orders, 0) AS orders
FROM days d CROSS JOIN (SELECT DISTINCT order_status FROM m) s LEFT JOIN n USING (day, order_status)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH l AS (SELECT DISTINCT order_id, product_id FROM order_items),
p AS (SELECT product_id, count(*) AS n FROM l GROUP BY 1),
t AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM order_items)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM t JOIN p a ON a.product_id = product_a JOIN p b ON b.product_id = product_b"""

_LINK = """
  SELECT '{source}.{column}' AS link, '{target}' AS target, count(*) AS row_count, count(*) FILTER (k IS NULL) AS null_rows,
         count(*) FILTER (k IS NOT NULL AND NOT known) AS dangling_rows, count(DISTINCT k) FILTER (NOT known) AS dangling_keys
  FROM (SELECT {column} AS k, EXISTS (SELECT 1 FROM {target} t WHERE t.{column} = s.{column}) AS known FROM {source} s)"""

DANGLING_KEYS_SQL = " UNION ALL ".join(_LINK.format(source=s, column=c, target=t) for s, c, t in LINKS)

_FIGURES = """
  SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count, count(*) - count(x) AS null_count,
         min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS stddev_value, quantile_cont(x, 0.5) AS median_value
  FROM (SELECT CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END AS x FROM {table})"""

NUMERIC_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _FIGURES.format(table=table, column=f.name)
    for table, schema in SCHEMAS.items()
    if table != "order_feed"
    for f in schema.fields
    if isinstance(f.dataType, NumericType)
)

STRICT_ORDER_LOAD_SQL = f"""SELECT order_purchase_timestamp AS purchase_text, count(*) AS order_rows FROM shop_orders
WHERE order_purchase_timestamp <> '' AND {_t('order_purchase_timestamp')} IS NULL GROUP BY 1"""

SEGMENT_MIGRATION_SQL = f"""WITH {_PERSON_ORDERS.strip()},
p AS (SELECT po.*, po.order_id IN (SELECT order_id FROM order_items) AS has_items FROM po),
q AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(ts)), date_trunc('quarter', max(ts)), INTERVAL 3 MONTH))::DATE AS quarter FROM p
),
m AS (
  SELECT quarter, customer_unique_id AS u, sum(revenue)::DOUBLE AS r, count(*) AS n, greatest(date_sub('day', min(ts), max(ts)), 1) / 365.0 AS y
  FROM q JOIN p ON ts < quarter + INTERVAL 3 MONTH GROUP BY 1, 2 HAVING bool_or(has_items)
),
v AS (SELECT quarter, u, round((r / n) * (n / y::DOUBLE) * 3 * 0.6, 2) AS clv FROM m),
c AS (SELECT quarter, round(quantile_cont(clv, 0.33), 2) AS c1, round(quantile_cont(clv, 0.66), 2) AS c2 FROM v GROUP BY 1),
s AS (
  SELECT quarter, u, CASE WHEN clv <= c1 THEN 'Low CLV' WHEN clv <= c2 THEN 'Medium CLV' ELSE 'High CLV' END AS to_segment
  FROM v JOIN c USING (quarter)
)
SELECT s.quarter, b.to_segment AS from_segment, s.to_segment, count(*) AS persons
FROM s LEFT JOIN s b ON b.u = s.u AND b.quarter = s.quarter - INTERVAL 3 MONTH GROUP BY 1, 2, 3"""

DASHBOARD_CUBE_SQL = f"""WITH {_PERSON_ORDERS.strip()},
st AS (SELECT DISTINCT customer_id, coalesce(customer_state, 'unknown') AS customer_state FROM customers),
o AS (
  SELECT h.order_id, date_trunc('month', h.ts)::DATE AS month, st.customer_state, c.customer_unique_id
  FROM heads h JOIN cust c USING (customer_id) JOIN st USING (customer_id) WHERE h.ts IS NOT NULL
),
n AS (
  SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
  FROM products LEFT JOIN category_names USING (product_category_name)
),
l AS (
  SELECT o.*, coalesce(n.category, 'unknown') AS category, i.price
  FROM o JOIN (SELECT DISTINCT * FROM order_items) i USING (order_id) LEFT JOIN n USING (product_id)
)
SELECT month, customer_state, category, coalesce(sum(price::DECIMAL(28,6)), 0)::DOUBLE AS revenue, count(*) AS items,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons
FROM l GROUP BY CUBE (month, customer_state, category) HAVING count(*) > 0"""

SELLER_SCORECARD_SQL = f"""WITH s AS (SELECT seller_id, order_id, max({_t('shipping_limit_date')}) AS due FROM order_items GROUP BY 1, 2),
o AS (
  SELECT order_id, bool_or(coalesce(order_status = 'canceled', false)) AS canceled, min({_t('order_delivered_carrier_date')}) AS handover
  FROM shop_orders GROUP BY 1
),
r AS (
  SELECT s.seller_id, count(*) AS reviews, avg(review_score) AS avg_score
  FROM s JOIN order_reviews USING (order_id) WHERE review_score IS NOT NULL GROUP BY 1
),
c AS (
  SELECT seller_id, count(*) AS orders, count(*) FILTER (canceled) AS canceled_orders, count(handover > due) AS timed_orders,
         avg((handover > due)::INTEGER) AS late_share
  FROM s LEFT JOIN o USING (order_id) GROUP BY 1
)
SELECT c.*, coalesce(reviews, 0) AS reviews, avg_score FROM c LEFT JOIN r USING (seller_id)"""

COMPLAINT_WORDS_SQL = r"""WITH m AS (
  SELECT review_score <= 2 AS bad, list_distinct(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
),
w AS (SELECT bad, unnest(words) AS word FROM m)
SELECT word, count(*) AS reviews, count(*) FILTER (bad) AS bad_reviews,
       (count(*) FILTER (bad) / count(*)) / nullif((SELECT avg(bad::INTEGER) FROM m), 0) AS lift
FROM w GROUP BY 1"""
