"""Where jobs write their tables.

Outputs go under ``cadence.output.dir`` when the session sets it, else
under a ``cadence`` folder inside ``spark.checkpoint.dir`` -- the shared
folder a cluster names for durable intermediate data.  Every run writes
new directories (``<root>/<job>/<run>/<table>``); nothing is overwritten in
place, so readers of an earlier run are never disturbed.  A table is
complete when Spark's ``_SUCCESS`` marker is present.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder from the session, set up only for local sessions."""
    root = spark.conf.get("cadence.output.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="cadence-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/cadence"


def new_run_dir(spark: SparkSession, job: str) -> str:
    run = time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return f"{shared_root(spark)}/{job}/{run}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table once and read it back, which also cuts its lineage."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
