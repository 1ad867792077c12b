"""Reading the marketplace exports that a job needs from one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.files import read_export


class Exports:
    """Lazily read tables of one export folder, ``{data_dir}/{table}.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_export(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["order_items"]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]
