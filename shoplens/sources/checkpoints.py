"""Session-level helpers: the checkpoint folder and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.locations import shared_root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the shared output root only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{shared_root(spark)}/shoplens/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the reliable checkpoint folder and returns a frame that reads it back.

    Used before a result is read several times (CLV before quantiles and
    reports), so the joins behind it run once and a lost executor re-reads
    files instead of recomputing the lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
