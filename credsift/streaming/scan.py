"""Scanning arriving text with Structured Streaming.

Stateless scans (flag, findings, redaction) are the batch operators applied
to a streaming DataFrame: each micro-batch is scanned where it is read and
appended to a file sink whose commit log, together with the query's
checkpoint, makes the output exactly-once across stops and restarts.

Jobs that must remember earlier batches (a log line redelivered hours
later, a credential seen before) use ``foreachBatch`` with an idempotent
write: every attempt at micro-batch N writes a new ``batch_id=N/attempt=..``
folder, readers keep one committed attempt per batch, and reads of earlier
state only look at batches below N, so a batch replayed after a failure
yields the same table without overwriting or deleting anything.
Only masked text and SHA-256 digests are ever written, to sinks or state.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from credsift.operators.scan import scan_secrets

BATCH_COL = "batch_id"
ATTEMPT_COL = "attempt"


def findings_stream(stream: DataFrame, text_col, id_cols, rules=None) -> DataFrame:
    """Findings of a streaming DataFrame (stateless, append)."""
    return scan_secrets(stream, text_col, id_cols, rules)


def start_append(df: DataFrame, sink_path: str, checkpoint: str, name: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append a streaming frame to a Parquet sink, checkpointed."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(sink_path)


def _attempt() -> str:
    """A fresh, time-ordered name for one attempt at writing a batch."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``path`` without touching
    anything already there.

    Each attempt gets its own folder ``batch_id=N/attempt=..``; a batch
    replayed after a failure writes a new attempt with the same rows, and
    readers keep one committed attempt per batch, so nothing is ever
    overwritten or deleted."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/{BATCH_COL}={batch_id}/{ATTEMPT_COL}={_attempt()}")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType()),
                                               T.StructField(ATTEMPT_COL, T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType, where=None, only: int | None = None) -> DataFrame:
    """Rows of the latest committed attempt of every batch under ``path``
    (an empty frame before the first batch).  ``where`` filters rows
    before attempts are compared, so partition filters prune the scan.
    With ``only``, no folder but that batch's is looked at."""
    try:
        part = path if only is None else f"{path}/{BATCH_COL}={only}"
        rows = spark.read.schema(_with_batch(schema)).option("basePath", path).parquet(part)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "Path does not exist" not in str(e):
            raise
        return spark.createDataFrame([], _with_batch(schema))
    if where is not None:
        rows = rows.filter(where)
    # One row per batch: broadcast, as a shuffle would send all rows of a batch to one task.
    latest = rows.groupBy(BATCH_COL).agg(F.max(ATTEMPT_COL).alias(ATTEMPT_COL))
    return rows.join(F.broadcast(latest), [BATCH_COL, ATTEMPT_COL], "left_semi")


def earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: T.StructType,
                    where=None) -> DataFrame:
    """Rows written by micro-batches before ``batch_id`` (none at first)."""
    cond = F.col(BATCH_COL) < batch_id
    if where is not None:
        cond = cond & where
    return _read(spark, path, schema, cond).drop(BATCH_COL, ATTEMPT_COL)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by micro-batches, without the batch columns."""
    return _read(spark, path, schema).drop(BATCH_COL, ATTEMPT_COL)


def batch_before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Rows written by the micro-batch right before ``batch_id`` (none at first).
    The cost does not grow with the number of batches."""
    return _read(spark, path, schema, only=batch_id - 1).drop(BATCH_COL, ATTEMPT_COL)


def last_batch(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by the latest micro-batch."""
    rows = _read(spark, path, schema)
    return rows.join(F.broadcast(rows.agg(F.max(BATCH_COL).alias(BATCH_COL))), BATCH_COL, "left_semi").drop(BATCH_COL, ATTEMPT_COL)
