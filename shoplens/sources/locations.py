"""Where jobs put what they write.

Jobs write into the shared folder the cluster names in ``spark.checkpoint.dir``
(or, when that is unset, under the SQL warehouse).  Each run takes a new folder
of its own, so no run ever replaces or removes another run's files.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "spark.shoplens.outputDir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: an explicit setting, the checkpoint folder or the warehouse."""
    conf = spark.conf
    for key in (OUTPUT_ROOT_KEY, "spark.checkpoint.dir"):
        value = conf.get(key, None)
        if value:
            return value.rstrip("/")
    context = spark.sparkContext
    if not context.master.startswith("local") and not context.getConf().contains("spark.sql.warehouse.dir"):
        raise ValueError(f"set {OUTPUT_ROOT_KEY} or spark.checkpoint.dir to a folder that all machines of the cluster share")
    return conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_name() -> str:
    """A name that no other run has."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"run-{stamp}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder for one run of ``job``."""
    return f"{shared_root(spark)}/shoplens/{job}/{new_run_name()}"
