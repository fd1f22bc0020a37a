"""Readers for the text tables the scanner works on.

Every table is read with a declared schema, so a file with drifted types
fails fast instead of being silently re-inferred, and column pruning and
filters reach the Parquet scan.  Paths are always passed in by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]),
    "pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]),
    "conversations": T.StructType([
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    "log_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("service", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("trace_id", T.StringType()),
        T.StructField("message", T.StringType()),
    ]),
    "repos": T.StructType([
        T.StructField("repo_id", T.LongType()),
        T.StructField("org", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("visibility", T.StringType()),
        T.StructField("default_branch", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("owner_team", T.StringType()),
    ]),
    "source_files": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("content", T.StringType()),
    ]),
    "file_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("commit_sha", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
    ]),
    "chat_messages": T.StructType([
        T.StructField("msg_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("edited_at", T.TimestampType()),
        T.StructField("edit_seq", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("parent_msg_id", T.LongType()),
    ]),
    "config_entries": T.StructType([
        T.StructField("entry_id", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("environment", T.StringType()),
        T.StructField("key_name", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
    ]),
    "pastes": T.StructType([
        T.StructField("paste_id", T.LongType()),
        T.StructField("author_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("syntax", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "scan_rules": T.StructType([
        T.StructField("rule_id", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("provider", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("secret_group", T.IntegerType()),
        T.StructField("min_entropy", T.DoubleType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
}
SCHEMAS["default_rules"] = SCHEMAS["scan_rules"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table from ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
