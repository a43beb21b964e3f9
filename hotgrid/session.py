"""Where jobs keep their tables and checkpoints.

Jobs never invent a folder: they use the shared folder the cluster names
in ``spark.checkpoint.dir`` (or the checkpoint folder set on the context),
so checkpoints and written tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for checkpoints and job tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints and job tables")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's tables under the shared folder."""
    return "/".join([shared_dir(spark), "hotgrid", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, not yet existing folder for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder for ``name`` and read back, so that all later steps see one evaluation."""
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_by_day(df: DataFrame, ts: str, name: str) -> DataFrame:
    """``df`` and the ``day`` of ``ts``, written to a folder for each day, so that reading one day reads no other."""
    path = fresh_dir(df.sparkSession, name)
    rows = df.withColumn("day", F.to_date(ts))
    rows.hint("rebalance", "day").write.mode("errorifexists").partitionBy("day").parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path)
