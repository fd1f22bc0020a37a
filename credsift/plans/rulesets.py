"""Rulesets kept as data.

A ruleset table holds versioned rules.  Loading it keeps each rule's
highest version, rejects rules that would break a scan (disabled, invalid
pattern, pattern matching the empty string, capture group out of range)
and publishes the accepted ones as :class:`~credsift.rules.Rule` records.

Rules become literal patterns inside the compiled scan expression, so the
accepted ruleset is necessarily brought to the driver; its size is checked
against ``MAX_RULES`` (a ruleset is configuration, not data).  Patterns are
checked by Spark with the same regular-expression engine the scan runs on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES
from credsift.plans.config import config_findings
from credsift.plans.logs import log_findings
from credsift.plans.places import latest_entry_ids, place_findings
from credsift.rules import Rule, capture_groups, to_java
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

MAX_RULES = 5_000

REPORT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType(), False),
    T.StructField("version", T.IntegerType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("reason", T.StringType(), True),
])


@dataclass(frozen=True)
class LoadedRuleset:
    rules: tuple[Rule, ...]
    report: DataFrame


def current_versions(table: DataFrame) -> DataFrame:
    """Each rule_id's highest version (copies of a version are identical)."""
    cols = [c for c in table.columns if c != "rule_id"]
    return table.groupBy("rule_id").agg(F.max_by(F.struct(*cols), F.col("version")).alias("_r")).select(
        "rule_id", "_r.*"
    )


def load_ruleset(spark: SparkSession, table: DataFrame) -> LoadedRuleset:
    """Validate a ruleset table and publish its accepted rules.

    Patterns are checked by Spark itself, with the engine the scan uses:
    ``try_reflect`` compiles each rendered pattern (NULL when it is not a
    valid expression) and only valid ones are tried on the empty string."""
    rows = current_versions(table).limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"ruleset has more than {MAX_RULES} rules")
    rendered = [(r.rule_id, to_java(r.pattern)) for r in rows]
    checks = {}
    if rendered:
        df = spark.createDataFrame(rendered, "rule_id string, jp string")
        compiled = F.expr("try_reflect('java.util.regex.Pattern', 'compile', jp)").isNotNull()
        empty = F.when(compiled, F.expr("'' RLIKE jp"))
        checks = {r.rule_id: (r.ok, r.empty) for r in df.select("rule_id", compiled.alias("ok"), empty.alias("empty")).collect()}
    accepted: list[Rule] = []
    report = []
    for r in sorted(rows, key=lambda x: x.rule_id):
        ok, empty = checks[r.rule_id]
        if not r.enabled:
            reason = "disabled"
        elif not ok:
            reason = "invalid_pattern"
        elif empty:
            reason = "empty_match"
        elif r.secret_group is None or r.secret_group < 0 or r.secret_group > capture_groups(r.pattern):
            reason = "bad_group"
        else:
            reason = None
        report.append((r.rule_id, r.version, "accepted" if reason is None else "rejected", reason))
        if reason is None:
            accepted.append(Rule(
                r.rule_id, r.provider, r.category, r.description, r.pattern,
                secret_group=int(r.secret_group or 0),
                keywords=tuple(k.lower() for k in (r.keywords or []) if k),
                min_entropy=r.min_entropy,
            ))
    return LoadedRuleset(tuple(accepted), spark.createDataFrame(report, REPORT_SCHEMA))


def publish_ruleset(spark: SparkSession, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the accepted rules' current versions as a table for scans, and the
    report on every rule, which tells why the others are held back."""
    loaded = load_ruleset(spark, table)
    report = materialize(loaded.report, spark, "rule_report")
    accepted = current_versions(table).join(report.filter("status = 'accepted'").select("rule_id"), "rule_id", "left_semi")
    return materialize(accepted, spark, "accepted_rules"), report


def validate_scan_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report per rule: current version, accepted or rejected, and why."""
    return publish_ruleset(spark, read_table(spark, base_dir, "scan_rules"))[1]


def full_ruleset_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logs, files, chat and configuration scanned with the whole ``default_rules`` table."""
    rules = load_ruleset(spark, read_table(spark, base_dir, "default_rules")).rules
    return place_findings(spark, base_dir, (), rules)


def custom_log_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    published, _ = publish_ruleset(spark, read_table(spark, base_dir, "scan_rules"))
    loaded = load_ruleset(spark, published)
    if not loaded.rules:
        raise ValueError("the ruleset table has no accepted rules")
    logs = read_table(spark, base_dir, "log_lines")
    return log_findings(logs, rules=loaded.rules)


def scan_with_custom_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the log table with the accepted rules of the ruleset table."""
    f = custom_log_findings(spark, base_dir)
    return f.select("line_id", "rule_id", "match_redacted", "start_offset", "entropy", "confidence")


def ruleset_change_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule: findings of the built-in rules, of the ruleset table, of
    both, and of only one side, matched on (line_id, start_offset, rule_id)."""
    logs = read_table(spark, base_dir, "log_lines")
    key = ["line_id", "start_offset", "rule_id"]
    builtin = log_findings(logs, rules=REGISTRY_RULES).select(*key).withColumn("_b", F.lit(1))
    custom = custom_log_findings(spark, base_dir).select(*key).withColumn("_c", F.lit(1))
    both = builtin.join(custom, key, "full")
    return both.groupBy("rule_id").agg(
        F.count("_b").alias("n_builtin"),
        F.count("_c").alias("n_custom"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_c").isNotNull(), 1)).alias("n_both"),
        F.count(F.when(F.col("_b").isNotNull() & F.col("_c").isNull(), 1)).alias("n_only_builtin"),
        F.count(F.when(F.col("_b").isNull() & F.col("_c").isNotNull(), 1)).alias("n_only_custom"),
    )


def takedowns(pastes: DataFrame, config: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Pastes with findings of ``rules``: how many, of which rules and providers,
    and how many of their credentials the current configuration still uses."""
    spark = pastes.sparkSession
    providers = spark.createDataFrame([(r.rule_id, r.provider) for r in rules], "rule_id string, provider string")
    paste = ["paste_id", "author_id", "created_at"]
    found = materialize(scan_secrets(pastes, "body", paste, rules, extras=("secret_hash",)).select(
        *paste, "rule_id", "secret_hash", "confidence"), spark, "paste_findings")
    deployed = config_findings(config, rules, extras=("secret_hash",)).join(
        latest_entry_ids(config), "entry_id", "left_semi").select("secret_hash").distinct()
    used = found.select("paste_id", "secret_hash").distinct().join(deployed, "secret_hash", "left_semi").groupBy(
        "paste_id").agg(F.count("*").alias("n_deployed"))
    out = found.join(providers, "rule_id").groupBy(*paste).agg(
        F.count("*").alias("n_findings"), F.countDistinct("secret_hash").alias("n_secrets"),
        F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
        F.array_sort(F.collect_set("provider")).alias("providers"), F.max("confidence").alias("max_confidence"))
    return out.join(used, "paste_id", "left").fillna(0, ["n_deployed"])


def paste_takedown_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pastes to take down, found with the whole ``default_rules`` table."""
    rules = load_ruleset(spark, read_table(spark, base_dir, "default_rules")).rules
    return takedowns(read_table(spark, base_dir, "pastes"), read_table(spark, base_dir, "config_entries"), rules)
