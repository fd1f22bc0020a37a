"""Jobs over configuration snapshots.

An entry is scanned as the line ``key_name=value``, so assignment-style
rules see the key.  Values are flagged, masked and redacted where they are
stored; only masked values and flags are shuffled when snapshots are
reduced to the latest value per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.functions.expressions import entropy_sql, mask_sql
from credsift.operators.redact import redact_text
from credsift.operators.scan import flag_secrets, scan_secrets
from credsift.plans.common import REGISTRY_RULES, normalise_environment
from credsift.rules import rules_by_id
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

def entry_line():
    """The scanned text of an entry: key_name, '=', value (NULL value: NULL)."""
    return F.concat(F.col("key_name"), F.lit("="), F.col("value"))


# The same results stated in DuckDB SQL over the config_entries table, used to test the jobs.
MASKED_VALUES_SQL = """
SELECT entry_id, key_name,
       CASE WHEN value IS NULL THEN NULL
            WHEN length(value) <= 8 THEN repeat('*', length(value))
            ELSE left(value, 4) || '********' || right(value, 4) END AS value_masked
FROM config_entries
"""

VALUE_ENTROPY_SQL = """
SELECT entry_id, key_name, CAST(strlen(value) AS INTEGER) AS n_bytes,
       CASE WHEN value IS NULL THEN NULL
            WHEN value = '' THEN 0.0
            ELSE round(list_aggregate(regexp_extract_all(hex(encode(value)), '..'), 'entropy'), 4) END AS entropy
FROM config_entries
"""


def _config(spark, base_dir):
    return read_table(spark, base_dir, "config_entries")


def config_findings(config: DataFrame, rules=REGISTRY_RULES, extras: tuple[str, ...] = ()) -> DataFrame:
    ids = ["entry_id", "service", "environment", "key_name", "captured_at"]
    return scan_secrets(config, entry_line(), ids, rules, extras=extras)


def scan_config_entries_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    f = config_findings(_config(spark, base_dir), REGISTRY_RULES + (rules_by_id()["twilio-api-key"],))
    return f.select("entry_id", "service", "environment", "key_name", "captured_at", "rule_id",
                    "match_redacted", "start_offset", "entropy", "confidence")


def scan_config_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of configuration entries, written and read back."""
    return materialize(scan_config_entries_frame(spark, base_dir), spark, "config_findings")


def entropy_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte length and Shannon entropy (4 places) of every stored value."""
    c = _config(spark, base_dir)
    return c.select(
        "entry_id", "key_name",
        F.octet_length("value").cast("int").alias("n_bytes"),
        F.round(F.expr(entropy_sql("value")), 4).alias("entropy"),
    )


def mask_config_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every value masked as a known credential."""
    c = _config(spark, base_dir)
    return c.select("entry_id", "key_name", F.expr(mask_sql("value")).alias("value_masked"))


def redacted_values(config: DataFrame) -> DataFrame:
    """Adds ``value_redacted`` and ``n_redactions`` to configuration entries.

    An entry is scanned as its ``key=value`` line.  A credential in the key's
    name is masked there, so what the key becomes alone tells where the value
    begins.  Should a secret reach from the key into the value, the whole value
    is masked."""
    lines = config.withColumn("_line", entry_line()).withColumn("_key", F.concat("key_name", F.lit("=")))
    red = redact_text(lines, "_line", out="_line_redacted", rules=REGISTRY_RULES)
    red = redact_text(red, "_key", out="_key_redacted", count_col="_key_redactions", rules=REGISTRY_RULES)
    apart = F.col("_line_redacted").startswith(F.col("_key_redacted"))
    value = F.when(apart, F.expr("substring(_line_redacted, char_length(_key_redacted) + 1)")).otherwise(F.expr(mask_sql("value")))
    return red.withColumn("value_redacted", F.when(F.col("value").isNotNull(), value)).withColumn(
        "n_redactions", F.when(F.col("value").isNull(), 0).when(
            apart, F.col("n_redactions") - F.col("_key_redactions")).otherwise(1)).drop(
        "_line", "_key", "_line_redacted", "_key_redacted", "_key_redactions")


def redact_config_entries_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return redacted_values(_config(spark, base_dir)).select(
        "entry_id", "service", "environment", "key_name", "value_redacted", "n_redactions")


def redact_config_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Configuration export with credentials masked inside values, written
    and read back."""
    return materialize(redact_config_entries_frame(spark, base_dir), spark, "config_redacted")


def masked_entries(config: DataFrame) -> DataFrame:
    """Entries with normalised environment, masked value and secret flag,
    computed where they are stored; the raw value is dropped."""
    flagged = flag_secrets(config.withColumn("_line", entry_line()), "_line", rules=REGISTRY_RULES)
    return flagged.select(
        "service", normalise_environment(F.col("environment")).alias("environment"), "key_name",
        "entry_id", "captured_at", F.expr(mask_sql("value")).alias("value_masked"), "has_secret",
    )


def upsert_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of masked entries into a latest-values table.

    Latest means greatest (captured_at, entry_id); the reduction is
    associative and idempotent, so batches may come in any order and a
    batch applied twice changes nothing."""
    both = batch if current is None else current.unionByName(batch)
    keys = ["service", "environment", "key_name"]
    order = F.struct("captured_at", "entry_id")
    latest = both.groupBy(*keys).agg(
        F.max_by(F.struct("entry_id", "captured_at", "value_masked", "has_secret"), order).alias("_l")
    )
    return latest.select(*keys, "_l.entry_id", "_l.captured_at", "_l.value_masked", "_l.has_secret")


def latest_config_values_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    return upsert_latest(None, masked_entries(_config(spark, base_dir)))


def latest_config_values(spark: SparkSession, base_dir: str, current: DataFrame | None = None) -> DataFrame:
    """Latest masked value per (service, environment, key), written and read back.

    ``current`` is the result of an earlier run, which the entries are merged into."""
    latest = upsert_latest(current, masked_entries(_config(spark, base_dir)))
    return materialize(latest, spark, "config_latest")


def config_exposure_by_env(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per environment: services with configuration, services and keys
    currently holding plain-text credentials."""
    latest = latest_config_values_frame(spark, base_dir)
    exposed = F.coalesce(F.col("has_secret"), F.lit(False))
    return latest.groupBy("environment").agg(
        F.countDistinct("service").alias("n_services"),
        F.countDistinct(F.when(exposed, F.col("service"))).alias("n_services_exposed"),
        F.count(F.when(exposed, 1)).alias("n_keys_exposed"),
    )
