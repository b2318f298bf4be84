"""Results kept in shared storage, so that later steps survive lost executors."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession, kind: str) -> str:
    """A new folder name under ``spark.checkpoint.dir``.

    Without that setting a session on one machine gets a temporary folder; on
    a cluster that is an error, as executors would not see each other's files.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        shared = tempfile.mkdtemp(prefix="checkpoints-")
    return f"{shared.rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def durable(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and reread, as compressed Parquet, from the shared folder.

    What is written stays there, as other results may still read it; let the
    storage expire it like Spark's own checkpoints.
    """
    folder = shared_folder(frame.sparkSession, "step")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
