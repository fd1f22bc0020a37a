"""Merge the file change feed, read as a stream, into the file findings table.

The table is kept merge-on-read, in two append-only parts written per
micro-batch: ``deciders`` (per file, the latest change of the batch) and
``findings`` (findings of those changes' contents, plus the starting
snapshot's findings under batch -1).  The current table is derived on read:
per file the decider with the greatest (changed_at, change_id) across all
batches wins, so a late change never overrides a newer one, a repeated
change changes nothing, and a replayed batch rewrites its own partition.
No raw content is written anywhere; findings are masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.plans.changes import change_findings, deciders
from credsift.plans.common import REGISTRY_RULES
from credsift.streaming.scan import read_batches, write_batch

DECIDER_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

TABLE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("match_redacted", T.StringType()),
    T.StructField("start_offset", T.IntegerType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

SNAPSHOT_BATCH = -1


class FileFindingsMerge:
    """foreachBatch target merging change batches into a findings table."""

    def __init__(self, path: str, rules=REGISTRY_RULES):
        self.path = path.rstrip("/")
        self.rules = rules

    def initialise(self, snapshot_findings: DataFrame) -> None:
        """Start the table from a snapshot findings table (file_id, repo_id,
        path and the finding columns)."""
        start = snapshot_findings.select(
            "file_id", "repo_id", "path", F.lit(None).cast("long").alias("change_id"),
            "rule_id", "match_redacted", "start_offset", "entropy", "confidence",
        )
        write_batch(start, f"{self.path}/findings", SNAPSHOT_BATCH)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        d = deciders(batch)
        live = d.filter(F.col("op") != "delete").select("file_id", "change_id")
        fresh = change_findings(batch, self.rules).join(live, ["file_id", "change_id"], "left_semi")
        write_batch(fresh.select(*TABLE_SCHEMA.fieldNames()), f"{self.path}/findings", batch_id)
        write_batch(d, f"{self.path}/deciders", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        """The current findings table."""
        all_d = read_batches(spark, f"{self.path}/deciders", DECIDER_SCHEMA)
        win = all_d.groupBy("file_id").agg(
            F.max_by(F.struct("change_id", "op"), F.struct("changed_at", "change_id")).alias("_w")
        ).select("file_id", "_w.change_id", "_w.op")
        f = read_batches(spark, f"{self.path}/findings", TABLE_SCHEMA)
        snap = f.filter(F.col("change_id").isNull()).join(win.select("file_id"), "file_id", "left_anti")
        live = win.filter(F.col("op") != "delete").select("file_id", "change_id")
        changed = f.filter(F.col("change_id").isNotNull()).join(live, ["file_id", "change_id"], "left_semi")
        changed = changed.dropDuplicates(["file_id", "change_id", "start_offset", "rule_id"])
        return snap.unionByName(changed)
