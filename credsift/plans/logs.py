"""Jobs over the application log table.

The log export delivers at least once: identical copies and later
redeliveries share a line_id, and a line counts once with the ingested_at
of its first arrival.  Deduplicating the whole table would shuffle every
message; instead

* ``first_arrivals`` keeps one small row per line_id (no message), and
* ``log_findings`` scans every stored row in place (narrow), writes the masked
  findings, and looks for the first copy of those lines only, so clean lines
  never cross a shuffle.

``payments-gateway`` holds about a tenth of the rows: every aggregation
below is keyed on line_id first (uniform) or combines map-side, so the hot
service never lands in one task with its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.operators.ordered import running_sum, with_neighbours
from credsift.operators.report import detectors
from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES, ratio
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

LINE_ATTRS = ["ingested_at", "emitted_at", "service", "host", "level", "trace_id"]


def first_arrivals(logs: DataFrame) -> DataFrame:
    """One row per line_id with the attributes of its earliest copy (and
    whether its message is NULL), never the message itself."""
    attrs = [F.col(c) for c in LINE_ATTRS] + [F.col("message").isNull().alias("message_is_null")]
    first = F.min_by(F.struct(*attrs), F.col("ingested_at"))
    return logs.groupBy("line_id").agg(first.alias("_a")).select("line_id", "_a.*")


def at_first_copies(raw: DataFrame, logs: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Of findings with a line's id and ``ingested_at``, those of each line's
    first copy, with the line's attributes.

    Without ``lines`` the findings are written first, and first copies are
    looked for among their lines only."""
    if lines is None:
        raw = materialize(raw, logs.sparkSession, "log_matches")
        lines = first_arrivals(logs.join(raw.select("line_id").distinct(), "line_id", "left_semi"))
    raw = raw.withColumnRenamed("ingested_at", "_copy_ingested_at")
    joined = raw.join(lines, "line_id").filter(F.col("_copy_ingested_at") == F.col("ingested_at"))
    return joined.drop("_copy_ingested_at")


def log_findings(logs: DataFrame, rules=REGISTRY_RULES, extras: tuple[str, ...] = (),
                 lines: DataFrame | None = None) -> DataFrame:
    """Findings of every line's first copy, with the line's attributes.

    Columns: line_id, service, host, emitted_at, ingested_at, level,
    trace_id, rule_id, match_redacted, start_offset, entropy, confidence,
    plus ``extras``."""
    raw = scan_secrets(logs, "message", ["line_id", "ingested_at"], rules, extras=extras)
    out = at_first_copies(raw, logs, lines).dropDuplicates(["line_id", "start_offset", "rule_id"])
    cols = ["line_id", "service", "host", "emitted_at", "ingested_at", "level", "trace_id",
            "rule_id", "match_redacted", "start_offset", "entropy", "confidence", *extras]
    return out.select(*cols)


def line_counts(findings: DataFrame) -> DataFrame:
    """Findings per line (line_id, n_findings)."""
    return findings.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_findings"))


def lines_with_counts(logs: DataFrame, rules=REGISTRY_RULES) -> DataFrame:
    """Every line once, with its number of findings (0 when clean)."""
    lines = first_arrivals(logs)
    counts = line_counts(log_findings(logs, rules, lines=lines))
    return lines.join(counts, "line_id", "left").withColumn(
        "n_findings", F.coalesce(F.col("n_findings"), F.lit(0))
    )


# ------------------------------------------------------------------ jobs


def scan_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings table of the log table, each line counted once, written and read back."""
    logs = read_table(spark, base_dir, "log_lines")
    f = log_findings(logs).select("line_id", "service", "host", "emitted_at", "ingested_at",
                                  "rule_id", "match_redacted", "start_offset", "entropy", "confidence")
    return materialize(f, spark, "log_findings")


def flag_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line once: does its message hold a credential (NULL if NULL)?

    The flag is derived from the findings of each line's first copy, so
    messages are scanned where they are stored and never shuffled."""
    logs = read_table(spark, base_dir, "log_lines")
    lines = first_arrivals(logs)
    leaking = log_findings(logs, lines=lines).select("line_id").distinct().withColumn("_hit", F.lit(True))
    out = lines.join(leaking, "line_id", "left")
    flag = F.when(F.col("message_is_null"), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("_hit"), F.lit(False)))
    return out.select("line_id", "service", flag.alias("has_secret"))


def leaking_lines_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per service: lines, leaking lines, findings and the leak rate."""
    logs = read_table(spark, base_dir, "log_lines")
    lines = lines_with_counts(logs)
    agg = lines.groupBy("service").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_findings") > 0, 1)).alias("n_leaking_lines"),
        F.sum("n_findings").cast("long").alias("n_findings"),
    )
    return agg.withColumn("leak_rate", ratio(F.col("n_leaking_lines"), F.col("n_lines")))


def _leaking_line_attrs(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_findings(read_table(spark, base_dir, "log_lines")).dropDuplicates(["line_id"])


def top_leaking_services(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The k services with the most leaking lines (ties by name)."""
    per = _leaking_line_attrs(spark, base_dir).groupBy("service").agg(
        F.count(F.lit(1)).alias("n_leaking_lines")
    )
    order = [F.col("n_leaking_lines").desc(), F.col("service").asc()]
    # Top-k per partition then merged (no single-task sort of all groups);
    # ranks are numbered on the k survivors only.
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "service", "n_leaking_lines")


def leaking_hosts(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per service, the k hosts with the most leaking lines."""
    per = _leaking_line_attrs(spark, base_dir).groupBy("service", "host").agg(
        F.count(F.lit(1)).alias("n_leaking_lines")
    )
    w = Window.partitionBy("service").orderBy(F.col("n_leaking_lines").desc(), F.col("host").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("service", "rank", "host", "n_leaking_lines")


def leak_rate_by_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leak rate per log level, levels trimmed and upper-cased."""
    logs = read_table(spark, base_dir, "log_lines")
    lines = lines_with_counts(logs).withColumn("level", F.upper(F.trim("level")))
    agg = lines.groupBy("level").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_findings") > 0, 1)).alias("n_leaking_lines"),
    )
    return agg.withColumn("leak_rate", ratio(F.col("n_leaking_lines"), F.col("n_lines")))


def leaking_traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per trace with a leaking line: its lines, leaking lines, services
    and first and last ingestion times."""
    logs = read_table(spark, base_dir, "log_lines")
    lines = lines_with_counts(logs).filter(F.col("trace_id").isNotNull())
    agg = lines.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_findings") > 0, 1)).alias("n_leaking_lines"),
        F.countDistinct("service").alias("n_services"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return agg.filter(F.col("n_leaking_lines") > 0)


def log_leak_daily_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings per emission day (UTC) and detector category."""
    logs = read_table(spark, base_dir, "log_lines")
    f = log_findings(logs).filter(F.col("emitted_at").isNotNull())
    reg = detectors(spark).select("rule_id", "category")
    f = f.join(F.broadcast(reg), "rule_id", "left")
    day = F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col("emitted_at").cast("timestamp_ntz")))
    return f.groupBy(day.alias("day"), "category").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct("line_id").alias("n_lines"),
    )


def late_line_leaks(spark: SparkSession, base_dir: str, lag_hours: float = 1.0) -> DataFrame:
    """Findings in lines stored more than ``lag_hours`` after emission."""
    logs = read_table(spark, base_dir, "log_lines")
    f = log_findings(logs)
    lag = F.unix_micros("ingested_at") - F.unix_micros("emitted_at")
    late = f.filter(F.col("emitted_at").isNotNull() & (lag > F.lit(int(lag_hours * 3600 * 1_000_000))))
    return late.select(
        "line_id", "service", "emitted_at", "ingested_at",
        F.floor(lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"),
        "rule_id", "match_redacted", "start_offset",
    )


def log_secret_exposure_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (service, credential, rule): first and last emission, lines and
    the exposure in whole seconds.  Credentials are identified by the
    SHA-256 of the secret; the secret itself never leaves the scan."""
    logs = read_table(spark, base_dir, "log_lines")
    f = log_findings(logs, extras=("secret_hash",)).filter(F.col("emitted_at").isNotNull())
    agg = f.groupBy("service", "secret_hash", "rule_id").agg(
        F.min("emitted_at").alias("first_emitted_at"),
        F.max("emitted_at").alias("last_emitted_at"),
        F.countDistinct("line_id").alias("n_lines"),
    )
    secs = F.floor((F.unix_micros("last_emitted_at") - F.unix_micros("first_emitted_at")) / F.lit(1_000_000))
    return agg.withColumn("exposure_seconds", secs.cast("long"))


def leak_incidents(findings: DataFrame, quiet_hours: int = 6) -> DataFrame:
    """Leaking lines of a service, grouped into incidents.

    An incident ends when the service emits no leaking line for more than
    ``quiet_hours``.  Incidents are numbered over distinct moments, cut into
    chunks, so a service with most of the lines is spread over many tasks."""
    f = findings.filter(F.col("emitted_at").isNotNull())
    moments = with_neighbours(f.select("service", "emitted_at").distinct(), ["service"], "emitted_at")
    gap = F.unix_micros("emitted_at") - F.unix_micros("prev_emitted_at")
    starts = F.when(gap <= quiet_hours * 3_600_000_000, 0).otherwise(1)
    numbered = running_sum(moments, ["service"], "emitted_at", starts, "incident")
    return f.join(numbered.select("service", "emitted_at", "incident"), ["service", "emitted_at"]).groupBy(
        "service", "incident").agg(
        F.min("emitted_at").alias("started_at"), F.max("emitted_at").alias("ended_at"),
        F.countDistinct("line_id").alias("n_lines"), F.countDistinct("host").alias("n_hosts"),
        F.countDistinct("secret_hash").alias("n_secrets"),
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids")).drop("incident")


def service_leak_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of leaking log lines per service, each ended by six quiet hours."""
    found = log_findings(read_table(spark, base_dir, "log_lines"), extras=("secret_hash",))
    return leak_incidents(materialize(found, spark, "incident_findings"))
