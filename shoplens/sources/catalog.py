"""Stored tables: sets of typed Parquet tables that change together.

A store is a folder under the shared output root.  Every load writes all its tables
into a new folder and then, last of all, one row that names this folder.  Readers
follow the latest such row, so they see the old tables or the new ones, whole,
wherever a load stops.  In the catalog every load has a database of its own, whose
tables never change; the latest load's number says which one is current.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.locations import new_run_name


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def table_create(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Creates an empty typed table at ``location`` unless the table exists (no key is enforced)."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def _latest_load(spark: SparkSession, store: str) -> tuple[int, str | None]:
    """Number and folder of the latest finished load; 0 and None before the first."""
    try:
        loads = spark.read.parquet(f"{store}/finished")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0, None
        raise
    return tuple(loads.agg(F.max(F.struct("number", "folder"))).first()[0])


def current_load(spark: SparkSession, store: str) -> str | None:
    """The folder of the latest finished load, or None before the first."""
    return _latest_load(spark, store)[1]


def stored_table(spark: SparkSession, store: str, name: str, schema: StructType) -> DataFrame:
    """A table of the latest finished load; empty before the first."""
    folder = current_load(spark, store)
    return spark.read.schema(schema).parquet(f"{folder}/{name}") if folder else spark.createDataFrame([], schema)


def replace_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame], schemas: dict[str, StructType]) -> None:
    """Replaces all tables of the store together; earlier files stay where they are."""
    folder = f"{store}/{new_run_name()}"
    for name, df in tables.items():
        df.select(*[F.col(f.name).cast(f.dataType) for f in schemas[name].fields]).write.parquet(f"{folder}/{name}")
    finish_load(spark, store, folder)


def finish_load(spark: SparkSession, store: str, folder: str) -> None:
    """Makes ``folder`` the store's latest finished load."""
    row = spark.createDataFrame([(_latest_load(spark, store)[0] + 1, folder)], "number long, folder string")
    row.coalesce(1).write.mode("append").parquet(f"{store}/finished")


def register_tables(spark: SparkSession, name: str, store: str, schemas: dict[str, StructType]) -> str:
    """The catalog database of the latest finished load, created if it is missing; its tables are empty before the first.

    All tables of one database belong to one load, so whoever reads them by the name
    returned here sees tables that fit together, also while another load takes place.
    """
    number, folder = _latest_load(spark, store)
    database = f"{name}_load_{number}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for table, schema in schemas.items():
        table_create(spark, f"{database}.{table}", schema, f"{folder or f'{store}/empty'}/{table}")
    return database
