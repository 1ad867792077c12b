import datetime as dt

from pyspark.sql import functions as F

from shoplens.functions import active_days, active_years, is_test_row, parse_time, round_half_even
from shoplens.functions.ids import packed_id


def test_parse_time_accepts_three_shapes_and_rejects_the_rest(spark):
    texts = [
        " 2017-02-09 12:02:15 ",
        "2017-03-25",
        "2017-08-26T22:54:17",
        "2017-02-31 00:00:00",
        "2017-01-01 24:00:00",
        "",
        "not-a-date",
        "2017",
        "2017-01-05 01:02:03.5",
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time("s")).collect()]
    assert got == [
        dt.datetime(2017, 2, 9, 12, 2, 15),
        dt.datetime(2017, 3, 25),
        dt.datetime(2017, 8, 26, 22, 54, 17),
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_active_days_counts_elapsed_periods_and_zero_counts_as_one_day(spark):
    df = spark.createDataFrame(
        [("2017-03-01 23:00:00", "2017-03-03 01:00:00"), ("2017-03-01 10:00:00", "2017-03-01 11:00:00"), (None, None)],
        "a string, b string",
    )
    days = active_days(parse_time("a"), parse_time("b"))
    rows = df.select(days.alias("d"), active_years(days).alias("y")).collect()
    assert [r.d for r in rows] == [1, 0, None]
    assert rows[0].y == 1 / 365 and rows[1].y == 1 / 365 and rows[2].y is None


def test_round_half_even_rounds_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.575,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 1.01, 0.57, 2.5]


def test_split_is_a_pure_function_of_the_key(spark):
    keys = spark.range(2000).select(F.md5(F.col("id").cast("string")).alias("k"))
    a = {r.k: r.t for r in keys.select("k", is_test_row("k").alias("t")).collect()}
    b = {r.k: r.t for r in keys.repartition(7).select("k", is_test_row("k").alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.25 < share < 0.35


def test_packed_ids_are_short_and_differ_as_the_ids_do(spark):
    digits = ["0" * 32, "a1" * 16, "0" * 31 + "1"]
    others = ["", "x", "A1" * 16, "a1" * 8, "a1" * 16 + "0", "a1" * 16 + "\n", "\0" * 16, "é" * 16]
    rows = spark.createDataFrame([(i,) for i in [*digits, *others, None]], "id string").select("id", packed_id("id").alias("packed"))
    packed = {r["id"]: r["packed"] for r in rows.collect()}
    assert packed.pop(None) is None and len(set(map(bytes, packed.values()))) == len(digits + others)
    assert [bytes(packed[i]) for i in digits] == [bytes.fromhex(i) for i in digits]
