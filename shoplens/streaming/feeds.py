"""Stream sources and exactly-once fact sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoplens.sources.schemas import SCHEMAS


def stream_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving anywhere under ``folder`` (optionally only those matching ``file_glob``)."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_export(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The export ``{data_dir}/{name}.parquet``, one file or a folder of part files, read as a stream."""
    # Written as a pattern, the address may name a file as well as a folder.
    return stream_files(spark, f"{data_dir.rstrip('/')}/{name}[.]parquet", SCHEMAS[name], None, max_files_per_trigger)


def with_arrival(stream: DataFrame) -> DataFrame:
    """Adds ``arrival``, each row's file and its place there; an export lists its rows in this order."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return stream.withColumn("arrival", place)


def append_facts(stream: DataFrame, keys: list[str] | None, sink: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """De-duplicates ``stream`` on ``keys`` (all columns when None) and appends new rows to ``sink``.

    The dedup state and the sink's commit log live under ``checkpoint`` and
    ``sink``, so a restarted query neither loses nor repeats a row.  With
    ``once`` the query processes what is available and stops.
    """
    deduped = stream.dropDuplicates(keys) if keys else stream.dropDuplicates()
    writer = deduped.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def run_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def read_facts(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows committed to a fact sink (read through its commit log), or none yet."""
    return spark.read.schema(schema).parquet(sink)
