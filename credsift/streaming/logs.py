"""Streaming jobs over the log stream.

The log stream delivers at least once: a line may arrive twice in one
micro-batch or again at any later time.  Jobs that need every line take
``first_copies`` of the stream, which remembers line ids in keyed state on
disk: a micro-batch looks up its own ids only, however long the stream has
run.  The findings and alert sinks need no such memory: a copy of a line
without findings has none either, so what they have written tells what is new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.operators.redact import redact_text
from credsift.operators.scan import count_secrets
from credsift.plans.common import REGISTRY_RULES
from credsift.plans.logs import log_findings
from credsift.streaming.scan import batch_before, earlier_batches, last_batch, read_batches, write_batch

FINDINGS_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("match_redacted", T.StringType()),
    T.StructField("start_offset", T.IntegerType()),
    T.StructField("entropy", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
])

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("quarantined", T.BooleanType()),
    T.StructField("n_findings", T.IntegerType()),
    T.StructField("message_redacted", T.StringType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField("secret_hash", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("match_redacted", T.StringType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("start_offset", T.IntegerType()),
])


def _written(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """Ids of the lines that earlier micro-batches have written to a sink."""
    return earlier_batches(spark, path, batch_id, schema).select("line_id")


class LogFindingsSink:
    """foreachBatch target: append findings of newly seen log lines to ``path/findings``."""

    def __init__(self, path: str, rules=REGISTRY_RULES):
        self.path = path.rstrip("/")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        known = _written(batch.sparkSession, f"{self.path}/findings", batch_id, FINDINGS_SCHEMA)
        f = log_findings(batch, self.rules).join(known, "line_id", "left_anti")
        write_batch(f.select(*FINDINGS_SCHEMA.fieldNames()), f"{self.path}/findings", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.path}/findings", FINDINGS_SCHEMA)


def first_copies(stream: DataFrame, key: str = "line_id", order: str = "ingested_at") -> DataFrame:
    """Each line of a stream once: its earliest copy in the first micro-batch that has it.

    Ids are kept for as long as the stream runs, so a copy is recognised
    however late it comes.  The rows of a micro-batch are dealt out by id, and a
    task holds its share of them while it looks for the earliest copies."""

    def earliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            by_key = pc.sort_indices(table, sort_keys=[(key, "ascending"), (order, "ascending")]).to_numpy()
            ids = table.column(key).take(pa.array(by_key)).combine_chunks()
            changes = pc.fill_null(pc.not_equal(ids.slice(1), ids.slice(0, max(len(ids) - 1, 0))), True).to_numpy(zero_copy_only=False)
            yield from table.take(pa.array(np.sort(by_key[np.append(True, changes)]))).to_batches(max_chunksize=10_000)

    return stream.repartition(key).mapInArrow(earliest, stream.schema).dropDuplicates([key])


def masked_lines(stream: DataFrame, rules=REGISTRY_RULES) -> DataFrame:
    """Every line of the stream once, with its message redacted and its findings counted.

    Messages are redacted where they are read, before any shuffle, so only
    masked text leaves the scan."""
    red = redact_text(stream.select("line_id", "ingested_at", "service", "message"), "message",
                      out="message_redacted", rules=rules)
    red = count_secrets(red, "message", rules=rules)
    return first_copies(red.select(
        "line_id", "service", "ingested_at", (F.col("n_findings") > 0).alias("quarantined"), "n_findings", "message_redacted"))


class QuarantineSink:
    """foreachBatch target for ``masked_lines``: lines that held a credential go
    to the quarantine sink, the others to the clean sink."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Both sinks read the same (masked) rows: scan and look up once.
        rows = batch.persist()
        try:
            write_batch(rows.filter("quarantined"), f"{self.path}/quarantine", batch_id)
            write_batch(rows.filter(~F.col("quarantined")), f"{self.path}/clean", batch_id)
        finally:
            rows.unpersist()

    def result(self, spark: SparkSession) -> DataFrame:
        q = read_batches(spark, f"{self.path}/quarantine", LINES_SCHEMA)
        c = read_batches(spark, f"{self.path}/clean", LINES_SCHEMA)
        return q.unionByName(c)


class FirstSeenAlerts:
    """foreachBatch target: one alert per credential (secret_hash, rule_id)
    the first time it appears.  Alerts hold digests and masks only; the set
    of alerted credentials is the sink itself."""

    def __init__(self, path: str, rules=REGISTRY_RULES):
        self.path = path.rstrip("/")
        self.rules = rules

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        f = log_findings(batch, self.rules, extras=("secret_hash",))
        order = F.struct("ingested_at", "line_id", "start_offset")
        first = f.groupBy("secret_hash", "rule_id").agg(
            F.min_by(F.struct("match_redacted", "line_id", "service", "ingested_at", "start_offset"), order).alias("_a")
        ).select("secret_hash", "rule_id", "_a.*")
        known = earlier_batches(spark, f"{self.path}/alerts", batch_id, ALERT_SCHEMA).select("secret_hash", "rule_id")
        alerts = first.join(known, ["secret_hash", "rule_id"], "left_anti").select(*ALERT_SCHEMA.fieldNames())
        write_batch(alerts, f"{self.path}/alerts", batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.path}/alerts", ALERT_SCHEMA).drop("start_offset")


#: Keeps stream state on disk, with only what a micro-batch touches in memory.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass",
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def run_foreach_batch(stream: DataFrame, target, checkpoint: str, name: str | None = None):
    """Run a foreachBatch target over everything available, then stop.

    State is kept on disk unless the session names a state store of its own."""
    conf = stream.sparkSession.conf
    w = stream.writeStream.foreachBatch(target).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    chosen = STATE_STORE[0] in conf.getAll
    if not chosen:
        conf.set(*STATE_STORE)
    try:
        q = w.start()  # the query keeps a copy of the settings
    finally:
        if not chosen:
            conf.unset(STATE_STORE[0])
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


# ------------------------------------------------------------ hourly counts

HOUR = 3600 * 1_000_000

HOURS_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_leaking_lines", T.LongType()),
    T.StructField("n_findings", T.LongType()),
])

DIVERTED_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("n_findings", T.IntegerType()),
])

CLOCK_SCHEMA = T.StructType([T.StructField("arrived", T.LongType())])


def counted_lines(stream: DataFrame, rules=REGISTRY_RULES) -> DataFrame:
    """Every line of the stream once, with its number of findings and without its message."""
    lines = count_secrets(stream.select(*(c for c in DIVERTED_SCHEMA.fieldNames() if c != "n_findings"), "message"), "message", rules=rules)
    return first_copies(lines.select(*DIVERTED_SCHEMA.fieldNames()))


class HourlyLeakCounts:
    """foreachBatch target for ``counted_lines``: lines, leaking lines and findings
    per service and hour of emission (UTC).

    Hours are told by the hosts' clocks, but what is final is told by the
    stream's own time of ingestion, so a host clock that runs fast or slow
    changes no other line's count.  A line is too late when it was ingested more
    than ``late_after_hours`` after emission or has no time of emission; once the
    stream is that far past an hour's end, the hour is final and is written to
    ``counts``, once.  Too-late lines go to ``too_late``, and so would a line that
    is not late but arrives out of order, after its hour.

    A micro-batch adds to the hours that the one before it left open, and reads
    nothing older."""

    def __init__(self, path: str, late_after_hours: float = 2.0):
        self.path = path.rstrip("/")
        self.late = int(late_after_hours * HOUR)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = batch_before(spark, f"{self.path}/clock", batch_id, CLOCK_SCHEMA).agg(F.max("arrived")).first()[0]
        lines = batch.persist()
        try:
            now = lines.agg(F.max(F.unix_micros("ingested_at"))).first()[0]
            now = max((t for t in (before, now) if t is not None), default=None)
            final_at = lambda hour: F.unix_micros(hour) + F.lit(HOUR + self.late)
            hour = F.timestamp_micros(F.floor(F.unix_micros("emitted_at") / HOUR) * HOUR)
            late = F.coalesce(F.unix_micros("ingested_at") - F.unix_micros("emitted_at") > self.late, F.lit(True))
            if before is not None:
                late |= final_at(hour) <= before
            write_batch(lines.filter(late), f"{self.path}/too_late", batch_id)
            counts = lines.filter(~late).groupBy("service", hour.alias("window_start")).agg(
                F.count("*").alias("n_lines"), F.count_if(F.col("n_findings") > 0).alias("n_leaking_lines"), F.sum("n_findings").alias("n_findings"))
            hours = batch_before(spark, f"{self.path}/open", batch_id, HOURS_SCHEMA).unionByName(counts).groupBy("service", "window_start").agg(
                *(F.sum(c).alias(c) for c in HOURS_SCHEMA.fieldNames()[2:])).persist()
            final = final_at(F.col("window_start")) <= F.lit(now).cast("long") if now is not None else F.lit(False)
            try:
                write_batch(hours.filter(final), f"{self.path}/counts", batch_id)
                write_batch(hours.filter(~final), f"{self.path}/open", batch_id)
            finally:
                hours.unpersist()
            write_batch(spark.createDataFrame([(now,)], CLOCK_SCHEMA), f"{self.path}/clock", batch_id)
        finally:
            lines.unpersist()

    def result(self, spark: SparkSession, ended: bool = False) -> DataFrame:
        """The final hours; all hours once the stream has ended."""
        counts = read_batches(spark, f"{self.path}/counts", HOURS_SCHEMA)
        return counts.unionByName(last_batch(spark, f"{self.path}/open", HOURS_SCHEMA)) if ended else counts

    def too_late(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.path}/too_late", DIVERTED_SCHEMA)
