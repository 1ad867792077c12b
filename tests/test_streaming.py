"""Streams fed file by file: restarts, repeats and late rows, against the batch answer."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens.operators import clv as clv_ops
from shoplens.operators import funnel, marketplace, stages
from shoplens.plans import order_reports, stream_jobs
from shoplens.sources.files import read_export
from shoplens.sources.schemas import CUSTOMERS, ORDER_FEED, ORDER_ITEMS, SHOP_ORDERS
from shoplens.streaming import jobs
from shoplens.streaming.feeds import stream_files


def _split_into_feed(df, folder, parts):
    """Writes ``df`` as ``parts`` files in reverse row order (so late rows come first), plus a repeated file."""
    chunks = df.withColumn("_c", F.abs(F.hash("order_id" if "order_id" in df.columns else "customer_id")) % parts)
    for i in range(parts):
        chunks.where(F.col("_c") == i).drop("_c").coalesce(1).write.parquet(f"{folder}/part_{i}")
    chunks.where(F.col("_c") == 0).drop("_c").coalesce(1).write.parquet(f"{folder}/repeat_0")


def _feeds(spark, root):
    return jobs.Feeds(
        stream_files(spark, f"{root}/orders", SHOP_ORDERS, max_files_per_trigger=1),
        stream_files(spark, f"{root}/items", ORDER_ITEMS, max_files_per_trigger=1),
        stream_files(spark, f"{root}/customers", CUSTOMERS, max_files_per_trigger=1),
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def tables(spark, sf001):
    return {n: read_export(spark, sf001, n) for n in ("shop_orders", "order_items", "customers")}


def test_streams_restart_without_counting_twice(spark, tables, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _split_into_feed(tables["shop_orders"], f"{feed}/orders_all", 3)
    _split_into_feed(tables["order_items"], f"{feed}/items_all", 3)
    _split_into_feed(tables["customers"], f"{feed}/customers_all", 3)
    # First run sees only part of each feed.
    for name in ("orders", "items", "customers"):
        spark.read.parquet(f"{feed}/{name}_all/part_0").write.parquet(f"{feed}/{name}/a")
    first = jobs.order_funnel_stream(spark, _feeds(spark, feed), state).first()
    # The rest arrives, including a repeated file; the job restarts from its checkpoints.
    for name in ("orders", "items", "customers"):
        for part in ("part_1", "part_2", "repeat_0"):
            spark.read.parquet(f"{feed}/{name}_all/{part}").write.parquet(f"{feed}/{name}/{part}")
    final = jobs.order_funnel_stream(spark, _feeds(spark, feed), state)
    batch = funnel.order_funnel(tables["shop_orders"], tables["customers"])
    assert _rows(final) == _rows(batch)
    assert first.total_orders < final.first().total_orders
    # A third run with nothing new changes nothing, nor do totals that a retried micro-batch wrote again.
    folder = f"{state}/funnel_totals/batch=0"
    spark.read.parquet(folder).write.mode("append").parquet(folder)
    assert _rows(jobs.order_funnel_stream(spark, _feeds(spark, feed), state)) == _rows(batch)
    clv = jobs.clv_stream(spark, _feeds(spark, feed), state)
    expected = clv_ops.clv_all_orders(tables["shop_orders"], tables["order_items"], tables["customers"])
    assert _rows(clv) == _rows(expected.select(*clv.columns))
    daily = jobs.daily_revenue_stream(spark, _feeds(spark, feed), state)
    assert _rows(daily) == _rows(marketplace.daily_revenue(tables["shop_orders"], tables["order_items"]))


def test_clv_upsert_log_appends_only_changed_customers(spark, tables, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    tables["customers"].write.parquet(f"{feed}/customers/all")
    tables["order_items"].write.parquet(f"{feed}/items/all")
    orders = tables["shop_orders"].withColumn("_h", F.abs(F.hash("customer_id")) % 2)
    orders.where("_h = 0").drop("_h").write.parquet(f"{feed}/orders/a")
    jobs.clv_stream(spark, _feeds(spark, feed), state)
    first = spark.read.parquet(f"{state}/clv_log").count()
    orders.where("_h = 1").drop("_h").write.parquet(f"{feed}/orders/b")
    final = jobs.clv_stream(spark, _feeds(spark, feed), state)
    log = spark.read.parquet(f"{state}/clv_log")
    expected = clv_ops.clv_all_orders(tables["shop_orders"], tables["order_items"], tables["customers"])
    assert _rows(final) == _rows(expected.select(*final.columns))
    assert log.where("version = 1").count() == log.count() - first
    assert log.count() == final.count()


def test_dedup_stream_and_status_upsert(spark, tables, tmp_path):
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _split_into_feed(tables["shop_orders"], f"{feed}/orders", 2)
    stream = stream_files(spark, f"{feed}/orders", SHOP_ORDERS, max_files_per_trigger=1)
    stored = jobs.order_dedup_stream(spark, stream, state)
    assert _rows(stored) == _rows(tables["shop_orders"].dropDuplicates())
    current = jobs.order_status_upsert(spark, stream_files(spark, f"{feed}/orders", SHOP_ORDERS, max_files_per_trigger=1), state)
    assert current.count() == tables["shop_orders"].select("order_id").distinct().count()
    # An order seen as shipped and later delivered keeps the delivered row.
    both = (
        tables["shop_orders"].groupBy("order_id").agg(F.collect_set("order_status").alias("s"))
        .where(F.array_contains("s", "shipped") & F.array_contains("s", "delivered"))
        .select("order_id")
    )
    statuses = current.join(both, "order_id").select("order_status").distinct().collect()
    assert all(r.order_status == "delivered" for r in statuses)


def test_late_orders_go_to_quarantine(spark, tmp_path):
    # Made-up orders: two arrivals, the second holding one order 7 weeks late and one undated.
    rows = [
        ("a", "c", "delivered", "2018-01-10 00:00:00"),
        ("b", "c", "delivered", "2018-01-20 00:00:00"),
        ("c", "c", "delivered", "2018-01-19 00:00:00"),
        ("d", "c", "delivered", "2017-12-01 00:00:00"),
        ("e", "c", "delivered", None),
    ]
    full = [r + (None, None, None, "2018-02-01") for r in rows]
    feed = str(tmp_path / "feed")
    spark.createDataFrame(full[:2], SHOP_ORDERS).coalesce(1).write.parquet(f"{feed}/b0")
    spark.createDataFrame(full[2:], SHOP_ORDERS).coalesce(1).write.parquet(f"{feed}/b1")
    stream = stream_files(spark, feed, SHOP_ORDERS, max_files_per_trigger=1)
    quarantined = jobs.late_order_quarantine(spark, stream, str(tmp_path / "state"), allowed_lateness_days=3)
    assert sorted((r.order_id, r.reason) for r in quarantined.collect()) == [("d", "late"), ("e", "no_purchase_time")]
    live = jobs.finished_attempts(spark, str(tmp_path / "state"), "live")
    assert sorted(r.order_id for r in live.collect()) == ["a", "b", "c"]


def test_streams_read_exports_that_are_folders_and_files(spark, sf001, tmp_path):
    for name in ("shop_orders", "order_items", "customers"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = _rows(order_reports.order_funnel(spark, sf001))
    assert _rows(stream_jobs.order_funnel_stream(spark, str(tmp_path))) == expected
    assert _rows(stream_jobs.order_funnel_stream(spark, sf001)) == expected
    assert stream_jobs.order_status_upsert(spark, str(tmp_path)).count() > 0


def test_orders_are_late_against_every_row_before_them(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ARRIVAL_RANGE", 2)
    days = [[5, 1, 9, 7, None, 5, 20], [16, 18, 30, 2]]
    for part, listed in enumerate(days):
        rows = [(f"{part}-{k}", d and f"2024-01-{d:02d} 10:00:00") for k, d in enumerate(listed)]
        columns = dict.fromkeys(SHOP_ORDERS.fieldNames(), [None] * len(rows)) | dict(zip(["order_id", "order_purchase_timestamp"], zip(*rows)))
        (tmp_path / "shop_orders.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.table({name: pa.array(values, pa.string()) for name, values in columns.items()}),
            tmp_path / "shop_orders.parquet" / f"part-{part}.parquet",
        )
    found = {r["order_id"]: r["reason"] for r in stream_jobs.late_order_quarantine(spark, str(tmp_path)).collect()}
    assert found == {"0-1": "late", "0-4": "no_purchase_time", "0-5": "late", "1-0": "late", "1-3": "late"}


def test_order_status_stream_gives_all_closed_days(spark, sf001, tmp_path):
    """Fed in three arrivals with a restart before each, the stream gives the batch answer for every day that is over."""
    feed = read_export(spark, sf001, "order_feed")
    cuts = feed.approxQuantile("arrived_at_ms", [0.4, 0.7], 0.001)
    folder, state = tmp_path / "feed", str(tmp_path / "state")
    at = F.col("arrived_at_ms")
    for i, part in enumerate([at <= cuts[0], (at > cuts[0]) & (at <= cuts[1]), at > cuts[1]]):
        feed.where(part).coalesce(1).write.parquet(str(folder / f"part_{i}"))
        found = _rows(jobs.order_status_stream(spark, stream_files(spark, str(folder), ORDER_FEED), state))
        heard = spark.read.parquet(*[str(folder / f"part_{k}") for k in range(i + 1)])
        last_day = max(r[0] for r in found)
        everything = [tuple(r) for r in stages.order_status_by_day(heard).collect()]
        known = {r[1] for r in found}
        assert found == sorted(r for r in everything if r[0] <= last_day and r[1] in known)
        open_days = heard.where(at >= F.unix_seconds(F.lit(f"{last_day} 00:00:00Z").cast("timestamp")) * 1000 + 86_400_000)
        assert open_days.select(F.floor(at / 86_400_000)).distinct().count() <= 2
