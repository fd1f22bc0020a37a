"""Jobs across all sources: logs, repository files, chat and configuration.

A *place* is where a credential was found: a log line (first copy), a file,
a chat message (any version) or a configuration entry.  A credential is
identified by ``secret_hash``, the SHA-256 of its secret, computed inside
the scan so the raw value never leaves it.  All four scans are narrow; the
union of their findings is small and every aggregate below combines
map-side, so a credential repeated in a third of all places still reduces
in parallel before its final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.operators.components import connected_components
from credsift.operators.report import detectors
from credsift.operators.scan import scan_secrets
from credsift.plans.changes import change_findings, upsert_findings
from credsift.plans.chat import chat_findings, redact_chat_messages_frame
from credsift.plans.common import REGISTRY_RULES
from credsift.plans.config import config_findings, normalise_environment
from credsift.plans.logs import log_findings
from credsift.plans.repos import file_findings, redact_source_files_frame
from credsift.rules import Rule, rules_by_id
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

PLACE_COLS = ["source", "place_id", "edit_seq", "owner", "place_time", "rule_id", "match_redacted",
              "start_offset", "entropy", "confidence"]


def place_findings(spark: SparkSession, base_dir: str, extras: tuple[str, ...] = ("secret_hash",),
                   rules=REGISTRY_RULES) -> DataFrame:
    """Findings of all four sources in one frame.

    Columns: source ('logs', 'files', 'chat', 'config'), place_id, edit_seq
    (chat only), owner ('service:..', 'repo:..', 'channel:..'), place_time,
    then the finding columns and ``extras``."""
    ex = list(extras)
    logs = log_findings(read_table(spark, base_dir, "log_lines"), rules, extras=extras).select(
        F.lit("logs").alias("source"), F.col("line_id").alias("place_id"),
        F.lit(None).cast("int").alias("edit_seq"), F.concat(F.lit("service:"), "service").alias("owner"),
        F.col("emitted_at").alias("place_time"), *PLACE_COLS[5:], *ex,
    )
    files = file_findings(read_table(spark, base_dir, "source_files"), rules, extras=extras).select(
        F.lit("files").alias("source"), F.col("file_id").alias("place_id"),
        F.lit(None).cast("int").alias("edit_seq"),
        F.concat(F.lit("repo:"), F.col("repo_id").cast("string")).alias("owner"),
        F.col("committed_at").alias("place_time"), *PLACE_COLS[5:], *ex,
    )
    chat = chat_findings(read_table(spark, base_dir, "chat_messages"), rules, extras=extras).select(
        F.lit("chat").alias("source"), F.col("msg_id").alias("place_id"), "edit_seq",
        F.concat(F.lit("channel:"), "channel").alias("owner"),
        F.col("sent_at").alias("place_time"), *PLACE_COLS[5:], *ex,
    )
    config = config_findings(read_table(spark, base_dir, "config_entries"), rules, extras=extras).select(
        F.lit("config").alias("source"), F.col("entry_id").alias("place_id"),
        F.lit(None).cast("int").alias("edit_seq"), F.concat(F.lit("service:"), "service").alias("owner"),
        F.col("captured_at").alias("place_time"), *PLACE_COLS[5:], *ex,
    )
    return logs.unionByName(files).unionByName(chat).unionByName(config)


def _with_registry(spark: SparkSession, f: DataFrame) -> DataFrame:
    reg = detectors(spark).select("rule_id", "provider", "category")
    return f.join(F.broadcast(reg), "rule_id", "left")


def unique_secrets_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct credentials, findings and places per provider."""
    f = _with_registry(spark, place_findings(spark, base_dir))
    return f.groupBy("provider").agg(
        F.first("category", ignorenulls=True).alias("category"),
        F.countDistinct("secret_hash").alias("n_secrets"),
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct("source", "place_id").alias("n_places"),
    )


def approx_unique_secrets_by_provider(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """As unique_secrets_by_provider with a HyperLogLog++ distinct count:
    fixed memory per group, mergeable across partitions."""
    f = _with_registry(spark, place_findings(spark, base_dir))
    return f.groupBy("provider").agg(
        F.approx_count_distinct("secret_hash", rsd).alias("n_secrets_approx"),
        F.count(F.lit(1)).alias("n_findings"),
    )


def entropy_quantiles_by_rule(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of secret entropy per rule."""
    f = place_findings(spark, base_dir, extras=())
    q = F.percentile_approx("entropy", [0.5, 0.9], accuracy)
    out = f.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_findings"), q.alias("_q"), F.max("entropy").alias("max_entropy")
    )
    return out.select("rule_id", "n_findings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.round("max_entropy", 4).alias("max_entropy"))


def rule_hit_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: findings, places, mean entropy and confidence, share."""
    f = place_findings(spark, base_dir, extras=())
    per = f.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct("source", "place_id").alias("n_places"),
        F.avg("entropy").alias("mean_entropy"),
        F.avg("confidence").alias("mean_confidence"),
    )
    # One row per rule: the total is over a handful of rows.
    total = F.sum("n_findings").over(Window.partitionBy())
    return per.withColumn("share", F.col("n_findings") / total)


def category_provider_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings and distinct credentials by category and provider, with
    category subtotals (level 1) and a grand total (level 0)."""
    f = _with_registry(spark, place_findings(spark, base_dir))
    out = f.rollup("category", "provider").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct("secret_hash").alias("n_secrets"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return out.filter(F.col("_g") != 2).select(level.alias("level"), "category", "provider", "n_findings", "n_secrets")


def generic_entropy_histogram(spark: SparkSession, base_dir: str, rule_id: str = "generic-api-key") -> DataFrame:
    """Generic findings per quarter-bit entropy bucket with the confidence
    range each bucket earns."""
    f = place_findings(spark, base_dir, extras=("entropy_raw",)).filter(F.col("rule_id") == rule_id)
    bucket = F.floor(F.col("entropy_raw") * 4) / 4.0
    return f.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def triage_sample(spark: SparkSession, base_dir: str, k: int = 20, seed: int = 42) -> DataFrame:
    """A uniform sample of min(k, n) findings per rule, reproducible by seed.

    Each finding gets a pseudo-random key hashed from the seed and its
    identity; the k smallest keys per rule form the sample.  Spark applies
    the per-rule limit before the shuffle, so a rule with a third of all
    findings still sends at most k rows per partition."""
    f = place_findings(spark, base_dir, extras=())
    key = F.xxhash64(F.lit(seed), "source", "place_id", "edit_seq", "start_offset", "rule_id")
    w = Window.partitionBy("rule_id").orderBy(key, "source", "place_id", "edit_seq", "start_offset")
    picked = f.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k)
    return picked.select("source", "place_id", "edit_seq", "rule_id", "start_offset", "match_redacted", "confidence")


def secret_reuse_across_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials found in at least two kinds of place."""
    f = place_findings(spark, base_dir)
    per = f.groupBy("secret_hash").agg(
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.countDistinct("source", "place_id").alias("n_places"),
        F.min("place_time").alias("first_seen_at"),
    )
    per = per.withColumn("n_sources", F.size("sources").cast("int"))
    return per.filter(F.col("n_sources") >= 2).select(
        "secret_hash", "rule_ids", "n_sources", "sources", "n_places", "first_seen_at"
    )


def secret_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest appearance of every credential, ties by source then place."""
    f = place_findings(spark, base_dir).filter(F.col("place_time").isNotNull())
    first = F.min_by(F.struct("place_time", "source", "place_id"), F.struct("place_time", "source", "place_id"))
    per = f.groupBy("secret_hash").agg(first.alias("_f"), F.countDistinct("source", "place_id").alias("n_places"))
    return per.select("secret_hash", F.col("_f.place_time").alias("first_seen_at"),
                      F.col("_f.source").alias("source"), F.col("_f.place_id").alias("place_id"), "n_places")


def latest_entry_ids(config: DataFrame) -> DataFrame:
    """entry_id of the latest entry of every (service, environment, key),
    by (captured_at, entry_id); no value is read."""
    keys = [F.col("service"), normalise_environment(F.col("environment")).alias("environment"), F.col("key_name")]
    return config.groupBy(*keys).agg(
        F.max_by("entry_id", F.struct("captured_at", "entry_id")).alias("entry_id")).select("entry_id")


def leaked_and_deployed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials leaked in logs or chat that are still configured in
    plain text, per service and environment."""
    logs = log_findings(read_table(spark, base_dir, "log_lines"), extras=("secret_hash",))
    chat = chat_findings(read_table(spark, base_dir, "chat_messages"), extras=("secret_hash",))
    leaked = (
        logs.select("secret_hash", F.col("line_id").alias("_line"), F.lit(None).cast("long").alias("_msg"))
        .unionByName(chat.select("secret_hash", F.lit(None).cast("long").alias("_line"), F.col("msg_id").alias("_msg")))
        .groupBy("secret_hash")
        .agg(F.countDistinct("_line").alias("n_log_lines"), F.countDistinct("_msg").alias("n_chat_messages"))
    )
    config = read_table(spark, base_dir, "config_entries")
    deployed = config_findings(config, extras=("secret_hash",)).join(latest_entry_ids(config), "entry_id", "left_semi")
    deployed = deployed.select(
        "secret_hash", "service", normalise_environment(F.col("environment")).alias("environment"), "key_name"
    ).groupBy("secret_hash", "service", "environment").agg(F.min("key_name").alias("key_name"))
    return deployed.join(leaked, "secret_hash").select(
        "secret_hash", "service", "environment", "key_name", "n_log_lines", "n_chat_messages"
    )


def owner_components(edges: DataFrame) -> DataFrame:
    """``(owner, label)``: owners linked, also through others, by sharing a credential."""
    mark = "\U0010FFFF"  # keeps credentials apart from owners, and after them in order
    graph = edges.select("owner", F.concat(F.lit(mark), F.col("secret_hash")).alias("secret"))
    return connected_components(graph).filter(~F.col("node").startswith(mark)).select(
        F.col("node").alias("owner"), F.col("component").alias("label"))


def secret_spread_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Owners (services, repositories, channels) grouped into clusters that
    share leaked credentials directly or transitively."""
    f = place_findings(spark, base_dir)
    labels = owner_components(f.select("owner", "secret_hash"))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(size, "label").select("owner", F.col("label").alias("component"), "component_size")


def generic_floor_rejects(spark: SparkSession, base_dir: str, rule_id: str = "generic-api-key") -> DataFrame:
    """Key-assignment candidates the generic rule's floor rejects, by the
    first failing reason: no_letter, no_digit, low_entropy."""
    base_rule: Rule = rules_by_id()[rule_id]
    floor = base_rule.min_entropy if base_rule.min_entropy is not None else 0.0
    candidate = Rule(base_rule.rule_id, base_rule.provider, base_rule.category, base_rule.description,
                     base_rule.pattern, secret_group=base_rule.secret_group, keywords=base_rule.keywords,
                     separators=base_rule.separators)
    extras = ("entropy_raw", "secret_has_letter", "secret_has_digit")
    logs = log_findings(read_table(spark, base_dir, "log_lines"), rules=(candidate,), extras=extras).select(
        F.lit("logs").alias("source"), F.col("line_id").alias("place_id"), *extras)
    config = config_findings(read_table(spark, base_dir, "config_entries"), rules=(candidate,), extras=extras).select(
        F.lit("config").alias("source"), F.col("entry_id").alias("place_id"), *extras)
    cands = logs.unionByName(config)
    reason = (
        F.when(~F.col("secret_has_letter"), "no_letter")
        .when(~F.col("secret_has_digit"), "no_digit")
        .when(F.col("entropy_raw") < floor, "low_entropy")
    )
    rejected = cands.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return rejected.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.countDistinct("place_id").alias("n_places")
    )


class SurvivingSecrets(RuntimeError):
    """A redacted export still holds a credential."""


def redaction_rescan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rescan the redacted file and chat exports; every row is a defect."""
    files = scan_secrets(redact_source_files_frame(spark, base_dir), "content_redacted", ["file_id"], REGISTRY_RULES)
    chat = scan_secrets(redact_chat_messages_frame(spark, base_dir), "body_redacted", ["msg_id"], REGISTRY_RULES)
    return files.select(F.lit("source_files").alias("source"), F.col("file_id").alias("row_id"), "rule_id",
                        "start_offset").unionByName(
        chat.select(F.lit("chat_messages").alias("source"), F.col("msg_id").alias("row_id"), "rule_id",
                    "start_offset"))


def redaction_rescan_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the redacted exports and fail the run if a credential survived.

    The surviving findings are written under the work folder first, so a
    failed audit leaves its evidence (masked) behind."""
    survivors = materialize(redaction_rescan(spark, base_dir), spark, "redaction_audit")
    n = survivors.count()
    if n:
        raise SurvivingSecrets(f"{n} credential findings survived redaction")
    return survivors


def live_credentials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each credential still lives now: the current configuration
    value of a key, the current content of a file after the change feed,
    the current version of a chat message.  Columns: source, place_id,
    owner, secret_hash, rule_id, confidence."""
    config = read_table(spark, base_dir, "config_entries")
    cfg = config_findings(config, extras=("secret_hash",)).join(latest_entry_ids(config), "entry_id", "left_semi").select(
        F.lit("config").alias("source"), F.col("entry_id").alias("place_id"),
        F.concat(F.lit("service:"), "service").alias("owner"), "secret_hash", "rule_id", "confidence")
    files = read_table(spark, base_dir, "source_files")
    changes = read_table(spark, base_dir, "file_changes")
    cur_files = upsert_findings(file_findings(files, extras=("secret_hash",)), changes,
                                extras=("secret_hash",)).select(
        F.lit("files").alias("source"), F.col("file_id").alias("place_id"),
        F.concat(F.lit("repo:"), F.col("repo_id").cast("string")).alias("owner"),
        "secret_hash", "rule_id", "confidence")
    chat = read_table(spark, base_dir, "chat_messages")
    current = chat.groupBy("msg_id").agg(F.max("edit_seq").alias("edit_seq"))
    cur_chat = chat_findings(chat, extras=("secret_hash",)).join(current, ["msg_id", "edit_seq"], "left_semi").select(
        F.lit("chat").alias("source"), F.col("msg_id").alias("place_id"),
        F.concat(F.lit("channel:"), "channel").alias("owner"), "secret_hash", "rule_id", "confidence")
    return cfg.unionByName(cur_files).unionByName(cur_chat)


def secret_rotation_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials to rotate first: every leaked credential that is still
    live somewhere (configuration, current files, current chat), with how
    many live places and owners hold it, where it was ever seen, and when it
    first leaked; ordered by live places, then confidence."""
    live = live_credentials(spark, base_dir).groupBy("secret_hash", "rule_id").agg(
        F.countDistinct("source", "place_id").alias("n_live_places"),
        F.countDistinct("owner").alias("n_live_owners"),
        F.array_sort(F.collect_set("source")).alias("live_in"),
        F.max("confidence").alias("confidence"),
    )
    changes = read_table(spark, base_dir, "file_changes")
    changed = change_findings(changes, extras=("secret_hash",)).select(
        F.lit("files").alias("source"), F.col("file_id").alias("place_id"), "secret_hash", "rule_id",
        F.col("changed_at").alias("place_time"))
    every = place_findings(spark, base_dir).select("source", "place_id", "secret_hash", "rule_id", "place_time")
    seen = every.unionByName(changed).groupBy("secret_hash", "rule_id").agg(
        F.countDistinct("source", "place_id").alias("n_places_ever"),
        F.array_sort(F.collect_set("source")).alias("seen_in"),
        F.min("place_time").alias("first_seen_at"),
    )
    out = live.join(seen, ["secret_hash", "rule_id"], "left")
    return out.select("secret_hash", "rule_id", "confidence", "n_live_places", "n_live_owners", "live_in",
                      "n_places_ever", "seen_in", "first_seen_at").orderBy(
        F.col("n_live_places").desc(), F.col("confidence").desc(), "secret_hash", "rule_id")


def detector_registry(spark: SparkSession, base_dir: str, min_confidence: float | None = None) -> DataFrame:
    """The curated detectors (rule_id, provider, category, confidence,
    description) with how often each fired across logs, files, chat and
    configuration; browsed by confidence, then rule id."""
    reg = detectors(spark, min_confidence=min_confidence)
    hits = place_findings(spark, base_dir, extras=()).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_findings"), F.countDistinct("source", "place_id").alias("n_places"))
    out = reg.join(hits, "rule_id", "left").fillna(0, ["n_findings", "n_places"])
    return out.orderBy(F.col("confidence").desc(), "rule_id")


def detector_coverage(spark: SparkSession, base_dir: str, by: str = "category") -> DataFrame:
    """Detectors per category (or provider), whether one is high-confidence,
    and the findings they produced across all sources, with a total row."""
    reg = detector_registry(spark, base_dir)
    return reg.rollup(by).agg(
        F.count(F.lit(1)).alias("n_detectors"),
        F.bool_or(F.col("confidence") >= F.lit(0.9)).alias("has_high_confidence"),
        F.sum("n_findings").cast("long").alias("n_findings"),
    ).orderBy(F.col(by).asc_nulls_last())
