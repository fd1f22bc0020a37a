"""The detector registry and reports over findings.

The registry is a dimension with one row per detector.  Its size is bounded
by the ruleset (a few dozen rows), never by the data, so joining it to
findings uses a broadcast hash join with no shuffle of the findings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.functions.expressions import confidence_tier
from credsift.rules import BUILTIN_RULES, as_rules

REGISTRY_SCHEMA = T.StructType([
    T.StructField("rule_id", T.StringType(), False),
    T.StructField("provider", T.StringType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("confidence", T.DoubleType(), False),
    T.StructField("description", T.StringType(), False),
])

# Entropy at which a generic rule's listed confidence is quoted.
LISTED_GENERIC_ENTROPY = 4.5
# A registry has as many rows as the ruleset has rules; far below this.
MAX_REGISTRY_ROWS = 10_000


def listed_confidence(rule_id: str) -> float:
    tier = confidence_tier(rule_id)
    if tier is None:
        tier = min(max(0.3 + (LISTED_GENERIC_ENTROPY - 3.0) * 0.225, 0.3), 0.75)
    return round(tier, 2)


def registry_rows(rules=None, curated: bool = True) -> list[tuple]:
    rules = as_rules(rules)
    if curated:
        rules = tuple(r for r in rules if r.curated)
    if len(rules) > MAX_REGISTRY_ROWS:
        raise ValueError("ruleset too large for a broadcast registry")
    return [(r.rule_id, r.provider, r.category, listed_confidence(r.rule_id), r.description) for r in rules]


def detectors(spark: SparkSession, min_confidence: float | None = None, curated: bool = True,
              rules=None) -> DataFrame:
    """The detector dimension: rule_id, provider, category, confidence
    (the tier, rounded to 2 places), description.

    ``curated=True`` lists the registry's notable detectors; ``False`` every
    rule of the ruleset.  ``min_confidence`` keeps rows at or above it."""
    df = spark.createDataFrame(registry_rows(rules, curated), REGISTRY_SCHEMA)
    if min_confidence is not None:
        df = df.filter(F.col("confidence") >= F.lit(float(min_confidence)))
    return df


def registry_sql(rules=None, curated: bool = True) -> str:
    """The registry as a VALUES query, for views created from SQL."""
    def q(s):
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"
    rows = ",\n  ".join(
        f"({q(a)}, {q(b)}, {q(c)}, CAST({d!r} AS DOUBLE), {q(e)})" for a, b, c, d, e in registry_rows(rules, curated)
    )
    return f"SELECT * FROM VALUES\n  {rows}\nAS t(rule_id, provider, category, confidence, description)"


def enrich_findings(findings: DataFrame, registry: DataFrame | None = None) -> DataFrame:
    """Add provider and category by rule_id (left join: rules missing from
    the registry keep their findings with NULLs).  The finding's own
    confidence and description win over the registry's."""
    if registry is None:
        registry = detectors(findings.sparkSession)
    dim = registry.select("rule_id", "provider", "category")
    return findings.join(F.broadcast(dim), "rule_id", "left")


def summarize_findings(findings: DataFrame, by: list[str] | tuple[str, ...] = (),
                       rule_id: str = "slack-bot-token", min_confidence: float = 0.9) -> DataFrame:
    """Count findings per group, whether ``rule_id`` fired, and whether all
    findings at or above ``min_confidence`` start past offset 0 (NULL when
    the group has none).  Partial aggregation runs map-side."""
    high = F.col("confidence") >= F.lit(float(min_confidence))
    return findings.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.bool_or(F.col("rule_id") == F.lit(rule_id)).alias("has_" + rule_id.split("-")[0]),
        F.bool_and(F.when(high, F.col("start_offset") > 0)).alias("high_after_start"),
    )


def detector_coverage(spark: SparkSession, by: str = "category", curated: bool = True,
                      rules=None, high: float = 0.9) -> DataFrame:
    """Detectors per category (or provider): how many, and whether any is
    high-confidence, with a grand total row (``by`` NULL)."""
    reg = detectors(spark, curated=curated, rules=rules)
    return (
        reg.rollup(by)
        .agg(
            F.count(F.lit(1)).alias("n_detectors"),
            F.bool_or(F.col("confidence") >= F.lit(high)).alias("has_high_confidence"),
        )
        .orderBy(F.col(by).asc_nulls_last())
    )


def builtin_rule_ids() -> list[str]:
    return [r.rule_id for r in BUILTIN_RULES]
