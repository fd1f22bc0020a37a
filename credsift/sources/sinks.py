"""Where jobs write their tables, checkpoints and streaming sinks.

Outputs go under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), so
that every executor sees them and lineage can be cut by reading a written
table back.  A fresh sub-folder is taken for every run; nothing is ever
deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared work folder named by the session.

    ``spark.checkpoint.dir`` first, then the SparkContext's checkpoint
    directory.  Without either, a session in local mode uses its SQL warehouse;
    on a cluster the job fails, as any other folder may be local to one machine
    and the others would miss its files."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/credsift-work"
    return base.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder for one output of one run."""
    return f"{work_dir(spark)}/credsift/{name}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, spark: SparkSession, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table in a fresh location and read it back.

    Used where a job's output is a written table: the returned frame is
    the table as stored, with its lineage cut."""
    path = write_table(df, new_location(spark, name), partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else spark.read.parquet(path)
