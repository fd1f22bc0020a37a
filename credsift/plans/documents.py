"""Jobs over text corpora: documents, web pages and conversation turns.

The functions taking a DataFrame work on any frame with an id column and
a text column; the ``(spark, base_dir)`` functions read the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.functions.expressions import confidence_sql
from credsift.operators.redact import redact_text
from credsift.operators.report import detectors, enrich_findings, summarize_findings
from credsift.operators.scan import filter_findings, filter_secrets, flag_secrets, scan_secrets
from credsift.plans.common import HIGH_CONFIDENCE, REGISTRY_RULES
from credsift.rules import BUILTIN_RULES
from credsift.sources.tables import read_table

# --------------------------------------------------- frame-level jobs


def corpus_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules=BUILTIN_RULES) -> DataFrame:
    """One masked, scored row per finding: id, then the six finding columns."""
    return scan_secrets(docs, text_col, [id_col], rules)


def corpus_flags(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=BUILTIN_RULES) -> DataFrame:
    return flag_secrets(docs, text_col, rules=rules).select(id_col, "has_secret")


def corpus_split(docs: DataFrame, keep: str, text_col: str = "text", rules=BUILTIN_RULES) -> DataFrame:
    return filter_secrets(docs, text_col, keep=keep, rules=rules)


def corpus_high_confidence(docs: DataFrame, min_confidence: float = HIGH_CONFIDENCE, rule_ids=None,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    f = corpus_findings(docs, id_col, text_col)
    return filter_findings(f, min_confidence, rule_ids).select(
        id_col, "rule_id", "match_redacted", "start_offset", "entropy", "confidence"
    )


def corpus_offsets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings located and numbered within each row by byte offset."""
    f = scan_secrets(docs, text_col, [id_col], BUILTIN_RULES, extras=("match_bytes",), ordinal=True)
    return f.select(id_col, "finding_no", "rule_id", "start_offset",
                    F.col("match_bytes").cast("int").alias("match_bytes"))


def rescore_confidence(findings: DataFrame) -> DataFrame:
    """Recompute confidence from rule_id and entropy with the tier formula."""
    return findings.select(
        *[c for c in findings.columns if c != "confidence"],
        F.expr(confidence_sql("rule_id", "entropy")).alias("confidence"),
    )


def corpus_redacted(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    red = redact_text(docs, text_col, out="text_redacted", rules=BUILTIN_RULES)
    return red.select(id_col, "text_redacted", "n_redactions")


def corpus_findings_by_provider(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    f = enrich_findings(corpus_findings(docs, id_col, text_col))
    return f.groupBy("provider", "category").agg(
        F.count(F.lit(1)).alias("n_findings"), F.countDistinct(id_col).alias("n_docs")
    )


def corpus_summary(docs: DataFrame, by: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings per group with the Slack and offset checks."""
    keyed = scan_secrets(docs, text_col, [id_col, by], BUILTIN_RULES)
    return summarize_findings(keyed, [by])


def corpus_rule_counts(docs: DataFrame, by: str = "source", rule_ids=("aws-access-token", "generic-api-key"),
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which kinds of credential leak from which source: findings and
    documents per (source, rule) for the given rules."""
    # The group column rides along with the scan: no join back to the text.
    keyed = filter_findings(scan_secrets(docs, text_col, [id_col, by], BUILTIN_RULES), rule_ids=list(rule_ids))
    return keyed.groupBy(by, "rule_id").agg(
        F.count(F.lit(1)).alias("n_findings"), F.countDistinct(id_col).alias("n_docs")
    )


def corpus_unlisted_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Findings of rules the curated registry does not list."""
    spark = docs.sparkSession
    listed = detectors(spark).select("rule_id")
    f = corpus_findings(docs, id_col, text_col).join(F.broadcast(listed), "rule_id", "left_anti")
    return f.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("n_findings"),
        F.countDistinct(id_col).alias("n_docs"),
        F.max("confidence").alias("confidence"),
    )


# ---------------------------------------------------- stored tables


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of the stored documents, with source and language."""
    docs = read_table(spark, base_dir, "documents")
    f = scan_secrets(docs, "text", ["doc_id", "source", "lang"], BUILTIN_RULES)
    return f.select("doc_id", "source", "lang", "rule_id", "match_redacted", "start_offset", "entropy", "confidence")


def unescape_quotes(col):
    """Undo the HTML quote escape (``&quot;``); nothing else is unescaped."""
    return F.replace(col, F.lit("&quot;"), F.lit('"'))


def scan_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings in raw web pages after undoing the HTML quote escape;
    offsets refer to the unescaped text."""
    pages = read_table(spark, base_dir, "pages")
    f = scan_secrets(pages, unescape_quotes(F.col("html")), ["page_id", "url"], BUILTIN_RULES)
    return f.select("page_id", "url", "rule_id", "match_redacted", "start_offset", "entropy", "confidence")


def scan_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings in assistant conversation turns; repeated turns count once.

    Turns are scanned in place and only findings are deduplicated."""
    conv = read_table(spark, base_dir, "conversations")
    f = scan_secrets(conv, "text", ["conv_id", "turn", "role"], REGISTRY_RULES)
    f = f.dropDuplicates(["conv_id", "turn", "start_offset", "rule_id"])
    return f.select("conv_id", "turn", "role", "rule_id", "match_redacted", "start_offset", "entropy", "confidence")
