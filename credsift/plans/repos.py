"""Jobs over the repository snapshot (source_files) and repos.

The export repeats about 1% of file rows identically.  File contents are
scanned where they are stored and only the findings are deduplicated, so
content never crosses a shuffle.  Two monorepos hold about a tenth of all
files: per-repository aggregates combine map-side, and distinct counts are
keyed on (repo, file) so the hot repositories are spread over many tasks.
The repos table is a dimension (hundreds of rows per scale unit); it is
joined with Catalyst's size-checked broadcast, which falls back to a
shuffle join when the table outgrows the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.operators.redact import redact_text
from credsift.operators.scan import scan_secrets
from credsift.plans.common import HIGH_CONFIDENCE, REGISTRY_RULES, normalise_visibility, ratio, test_path
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

FILE_ATTRS = ["file_id", "repo_id", "path", "language", "committed_at"]


def file_findings(files: DataFrame, rules=REGISTRY_RULES, extras: tuple[str, ...] = ()) -> DataFrame:
    """Findings of every file once: file attributes plus finding columns."""
    raw = scan_secrets(files, "content", FILE_ATTRS, rules, extras=extras)
    return raw.dropDuplicates(["file_id", "start_offset", "rule_id"])


def files_once(files: DataFrame) -> DataFrame:
    """One row per file_id with its attributes, without the content."""
    slim = files.select(
        *FILE_ATTRS,
        F.col("content").isNull().alias("content_is_null"),
    )
    return slim.dropDuplicates(["file_id"])


def _files(spark, base_dir):
    return read_table(spark, base_dir, "source_files")


def _repos(spark, base_dir):
    return read_table(spark, base_dir, "repos")


def scan_source_files_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    f = file_findings(_files(spark, base_dir))
    return f.select("file_id", "repo_id", "path", "rule_id", "match_redacted",
                    "start_offset", "entropy", "confidence")


def scan_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Masked findings table keyed by file, written and read back."""
    return materialize(scan_source_files_frame(spark, base_dir), spark, "source_file_findings")


def _per_repo(spark, base_dir):
    files = _files(spark, base_dir)
    f = file_findings(files)
    per_file = f.groupBy("file_id", "repo_id").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count(F.when(F.col("confidence") >= HIGH_CONFIDENCE, 1)).alias("n_high"),
    )
    per_repo = per_file.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_leaking_files"),
        F.sum("n_findings").cast("long").alias("n_findings"),
        F.sum("n_high").cast("long").alias("n_high"),
    )
    return files, per_repo


def leaks_by_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository with findings: files, leaking files, findings and
    high-confidence findings, with the repository's attributes."""
    files, per_repo = _per_repo(spark, base_dir)
    n_files = files_once(files).groupBy("repo_id").agg(F.count(F.lit(1)).alias("n_files"))
    repos = _repos(spark, base_dir).select(
        "repo_id", "org", "name", normalise_visibility(F.col("visibility")).alias("visibility"), "archived"
    )
    out = per_repo.join(n_files, "repo_id", "left").join(repos, "repo_id", "left")
    return out.select("repo_id", "org", "name", "visibility", "archived", "n_files",
                      "n_leaking_files", "n_findings", "n_high")


def leaks_by_org_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings by (org, visibility) with per-org subtotals (level 1 and 0)."""
    f = file_findings(_files(spark, base_dir))
    repos = _repos(spark, base_dir).select(
        "repo_id", "org", normalise_visibility(F.col("visibility")).alias("visibility")
    )
    per_repo = f.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.count(F.when(F.col("confidence") >= HIGH_CONFIDENCE, 1)).alias("n_high"),
    ).join(repos, "repo_id")
    out = per_repo.rollup("org", "visibility").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("n_findings").cast("long").alias("n_findings"),
        F.sum("n_high").cast("long").alias("n_high"),
    )
    # grouping_id: 0 = (org, visibility), 1 = org subtotal, 3 = grand total.
    out = out.filter(F.col("_g") < 3).withColumn("level", F.when(F.col("_g") == 0, 1).otherwise(0).cast("int"))
    return out.select("level", "org", "visibility", "n_repos", "n_findings", "n_high")


def public_repo_exposure(spark: SparkSession, base_dir: str) -> DataFrame:
    """High-confidence findings in public, unarchived repositories."""
    f = file_findings(_files(spark, base_dir)).filter(F.col("confidence") >= HIGH_CONFIDENCE)
    repos = _repos(spark, base_dir).filter(
        (normalise_visibility(F.col("visibility")) == "public") & (~F.col("archived"))
    ).select("repo_id", "org", "name")
    return f.join(repos, "repo_id").select(
        "repo_id", "org", "name", "file_id", "path", "rule_id", "match_redacted", "start_offset"
    )


def leak_rate_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of files with content that hold a credential, per language."""
    files = _files(spark, base_dir)
    with_content = files_once(files).filter(~F.col("content_is_null"))
    per_file = file_findings(files).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_findings"))
    joined = with_content.join(per_file, "file_id", "left")
    agg = joined.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count("n_findings").alias("n_leaking_files"),
        F.coalesce(F.sum("n_findings"), F.lit(0)).cast("long").alias("n_findings"),
    )
    return agg.withColumn("leak_rate", ratio(F.col("n_leaking_files"), F.col("n_files"))).select(
        "language", "n_files", "n_leaking_files", "leak_rate", "n_findings"
    )


def test_fixture_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository: findings and leaking files under test paths versus
    elsewhere."""
    f = file_findings(_files(spark, base_dir)).withColumn("_test", test_path(F.col("path")))
    return f.groupBy("repo_id").agg(
        F.count(F.when(F.col("_test"), 1)).alias("n_test_findings"),
        F.count(F.when(~F.col("_test"), 1)).alias("n_other_findings"),
        F.countDistinct(F.when(F.col("_test"), F.col("file_id"))).alias("n_test_files"),
        F.countDistinct(F.when(~F.col("_test"), F.col("file_id"))).alias("n_other_files"),
    )


def team_leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per owning team: repositories with findings and findings by tier."""
    f = file_findings(_files(spark, base_dir))
    per_repo = f.groupBy("repo_id").agg(
        F.count(F.when(F.col("confidence") >= HIGH_CONFIDENCE, 1)).alias("n_high"),
        F.count(F.when((F.col("confidence") >= 0.8) & (F.col("confidence") < HIGH_CONFIDENCE), 1)).alias("n_medium"),
        F.count(F.when(F.col("confidence") < 0.8, 1)).alias("n_low"),
        F.count(F.lit(1)).alias("n_findings"),
    )
    repos = _repos(spark, base_dir).select("repo_id", "owner_team")
    joined = per_repo.join(repos, "repo_id", "left")
    return joined.groupBy("owner_team").agg(
        F.count(F.lit(1)).alias("n_repos"),
        F.sum("n_high").cast("long").alias("n_high"),
        F.sum("n_medium").cast("long").alias("n_medium"),
        F.sum("n_low").cast("long").alias("n_low"),
        F.sum("n_findings").cast("long").alias("n_findings"),
    )


def truncated_private_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Private-key findings, flagged when the block has no closing line."""
    f = file_findings(_files(spark, base_dir), extras=("match_bytes", "has_end_line"))
    keys = f.filter(F.col("rule_id") == "private-key")
    return keys.select(
        "file_id", "path", "start_offset", (~F.col("has_end_line")).alias("truncated"),
        F.col("match_bytes").cast("int").alias("match_bytes"),
    )


def redact_source_files_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    # Redact where the rows are stored, then drop the repeated rows: only
    # redacted text ever reaches the shuffle.
    files = _files(spark, base_dir).filter(F.col("content").isNotNull())
    red = redact_text(files, "content", out="content_redacted", rules=REGISTRY_RULES)
    red = red.select("file_id", "repo_id", "path", "content_redacted", "n_redactions")
    return red.dropDuplicates(["file_id"])


def redact_source_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """A redacted copy of every file with content, written and read back."""
    return materialize(redact_source_files_frame(spark, base_dir), spark, "source_files_redacted")
