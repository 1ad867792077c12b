"""Reading the exports and writing CSV files.

The marketplace delivers one Parquet file (or folder) per table.  CSV is the
exchange format of the analysis: the CLV export and the cleaned tables are CSV
files with a header, and raw CSV exports can be read with a known schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shoplens.sources.schemas import SCHEMAS

# Texts that spreadsheets and data tools write for a missing value; a field must equal one exactly.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN",
    "None", "n/a", "nan", "null",
)

# CSV options that keep text and times exactly as written.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one exported table ``{data_dir}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_exports(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Reads several exported tables at once, keyed by table name."""
    return {name: read_export(spark, data_dir, name) for name in names}


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a CSV file, or a folder of part files, with a header; quoted text may hold line breaks.

    Without a schema the types are inferred.  With one, every field is read as
    text first, fields that equal a missing-value mark become null, quoted or not,
    and each column is then cast to its declared type.  A value of another type and a
    line with too few or too many fields are errors, not silent nulls.  As only the
    reader knows which line breaks end a row, one task reads each file.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true").option("mode", "FAILFAST")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text_schema = StructType([f.__class__(f.name, StringType(), True) for f in schema.fields])
    raw = reader.schema(text_schema).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        c = F.when(~c.isin(*MISSING_TOKENS), c)
        if not isinstance(field.dataType, StringType):
            c = F.trim(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def csv_export(df: DataFrame, path: str) -> str:
    """Writes ``df`` as CSV part files with a header into a new folder ``path``.

    Times are written as ``yyyy-MM-dd HH:mm:ss`` and text is written untrimmed.
    The folder must not exist yet, so an export never replaces earlier files.
    """
    df.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads back a folder written by :func:`csv_export` with its known schema."""
    return (
        spark.read.options(**_CSV_WRITE_OPTIONS)
        .options(multiLine="true", lineSep="\n")
        .schema(schema)
        .csv(path)
    )
