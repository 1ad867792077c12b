"""Loads that take effect whole or not at all: CSV exports and strictly typed orders."""

import datetime as dt

import pytest

from shoplens.plans import storage_jobs
from shoplens.sources import catalog
from shoplens.sources.files import MISSING_TOKENS, csv_export, csv_scan
from shoplens.sources.schemas import ORDER_REVIEWS, SHOP_ORDERS

# Made-up review texts that a loader could mistake for missing ones or for the end of a row.
KEPT = ["  ", "\n", "\r\n", " NA", "NA ", "na", "Nan", "-", "0", 'said "no"', 'a,b\r\nc,"d"\n', '"', "ção 😀", "\\", '\\"', "#N/A N/A N/A", "\r"]


def write_text(folder, text):
    folder.mkdir()
    (folder / "part.csv").write_bytes(text.encode())
    return str(folder)


def test_csv_fields_are_missing_only_when_they_equal_a_mark(spark, tmp_path):
    lines = [f'{i},"{mark}"' for i, mark in enumerate(MISSING_TOKENS)] + [f"{100 + i},{mark}" for i, mark in enumerate(MISSING_TOKENS)]
    quoted = [text.replace('"', '""') for text in KEPT]
    lines += [f'{200 + i},"{text}"' for i, text in enumerate(quoted)]
    path = write_text(tmp_path / "marks", "id,text\n" + "\n".join(lines) + "\n")
    found = {r["id"]: r["text"] for r in csv_scan(spark, path, spark.createDataFrame([], "id long, text string").schema).collect()}
    assert len(found) == 2 * len(MISSING_TOKENS) + len(KEPT)
    assert {found[i] for i in found if i < 200} == {None}
    assert [found[200 + i] for i in range(len(KEPT))] == KEPT


@pytest.mark.parametrize("body", ["1,2,3\n", "1\n", "x,2\n"])
def test_csv_rows_of_another_shape_are_errors(spark, tmp_path, body):
    path = write_text(tmp_path / "bad", "a,b\n" + body)
    with pytest.raises(Exception):
        csv_scan(spark, path, spark.createDataFrame([], "a long, b long").schema).collect()


def review_rows(spark, texts):
    rows = [(f"r{i}", f"o{i}", i % 5 + 1, None, t, "2018-01-01 00:00:00", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ORDER_REVIEWS)


def write_exports(spark, folder, reviews):
    for name, schema in storage_jobs.CSV_SCHEMAS.items():
        csv_export(reviews if name == "order_reviews" else spark.createDataFrame([], schema), f"{folder}/{name}.csv")


def test_csv_exports_are_stored_typed_and_unchanged(spark, tmp_path):
    reviews = review_rows(spark, [*KEPT, None, "twice", "twice"])
    reviews = reviews.union(reviews.limit(3))
    write_exports(spark, str(tmp_path), reviews)
    loaded = storage_jobs.load_csv_exports(spark, str(tmp_path))
    assert loaded.schema == ORDER_REVIEWS
    assert sorted(loaded.collect(), key=str) == sorted(reviews.collect(), key=str)
    store = storage_jobs.store_folder(spark, str(tmp_path))
    stored = {n: catalog.stored_table(spark, store, n, s) for n, s in storage_jobs.CSV_SCHEMAS.items()}
    assert all(df.schema == storage_jobs.CSV_SCHEMAS[n] for n, df in stored.items())


def export_orders(spark, folder, texts):
    rows = [(f"o{i}", "c", "shipped", t, None, None, None, "2018-01-01") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SHOP_ORDERS).write.mode("overwrite").parquet(f"{folder}/shop_orders.parquet")


def test_orders_load_only_when_every_time_can_be_read(spark, tmp_path):
    folder, good = str(tmp_path), [None, "", "2018-02-03", " 2018-02-03T04:05:06 ", "2018-02-03 04:05:06", "2018-02-03"]

    def stored():
        store = storage_jobs.strict_orders_store(spark, folder)
        rows = catalog.stored_table(spark, store, "orders", storage_jobs.TYPED_ORDERS).orderBy("order_id").collect()
        return [r["order_purchase_timestamp"] for r in rows]

    export_orders(spark, folder, [*good, "2018-02-31", " ", " ", "not-a-date", "NOT-a-date"])
    bad = {tuple(r) for r in storage_jobs.strict_order_load(spark, folder).collect()}
    assert bad == {("2018-02-31", 1), (" ", 2), ("not-a-date", 1), ("NOT-a-date", 1)}
    assert stored() == []
    export_orders(spark, folder, good)
    assert storage_jobs.strict_order_load(spark, folder).collect() == []
    day, time = dt.datetime(2018, 2, 3), dt.datetime(2018, 2, 3, 4, 5, 6)
    assert stored() == [None, None, day, time, time, day]
    export_orders(spark, folder, ["2018-13-01"])
    assert storage_jobs.strict_order_load(spark, folder).count() == 1
    assert len(stored()) == len(good)
