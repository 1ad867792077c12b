import datetime as dt

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from shoplens.sources.files import csv_export, csv_scan, read_csv_export

SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("n", LongType()),
        StructField("x", DoubleType()),
        StructField("t", TimestampNTZType()),
        StructField("text", StringType()),
    ]
)


def test_csv_export_round_trip_is_exact(spark, tmp_path):
    # Made-up rows with awkward text: quotes, commas, padding, line breaks, unicode and null.
    rows = [
        ("a", 1, 0.1 + 0.2, dt.datetime(2017, 1, 5, 1, 2, 3), 'say "hi", then go'),
        ("b", None, 1e-300, None, "  padded  "),
        ("c", -5, 123456789.123456789, dt.datetime(2018, 12, 31, 23, 59, 59), "São Paulo"),
        ("d", 0, None, dt.datetime(2017, 3, 1), None),
        ("e", 2, 1.5, None, 'two\nlines, "quoted"\n\nand a third'),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = csv_export(df, str(tmp_path / "out"))
    back = read_csv_export(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("*.csv"))
    assert "2017-01-05 01:02:03" in text and "T01:02" not in text


def test_csv_scan_reads_missing_tokens_and_a_byte_order_mark(spark, tmp_path):
    f = tmp_path / "in.csv"
    f.write_bytes("﻿id,n,x\nk1,1,2.5\nk2,NA,\nk3,N/A,NULL\n\"k,4\",7,1e3".encode("utf-8"))
    schema = StructType([StructField("id", StringType()), StructField("n", LongType()), StructField("x", DoubleType())])
    rows = sorted(csv_scan(spark, str(f), schema).collect())
    assert [tuple(r) for r in rows] == [("k,4", 7, 1000.0), ("k1", 1, 2.5), ("k2", None, None), ("k3", None, None)]
    inferred = csv_scan(spark, str(f))
    assert inferred.columns == ["id", "n", "x"]
