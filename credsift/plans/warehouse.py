"""Audit of every text column of a warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES
from credsift.sources.tables import table_path

TABLES = ("log_lines", "repos", "source_files", "file_changes", "chat_messages", "config_entries", "scan_rules",
          "default_rules", "pastes", "customer", "supplier", "part", "orders", "lineitem", "events", "documents",
          "embeddings", "pages", "labels", "conversations", "nation", "region", "benchmark")


def text_columns(df: DataFrame) -> list[T.StructField]:
    """Columns of strings or of arrays of strings."""
    return [f for f in df.schema if isinstance(f.dataType, T.StringType)
            or isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType)]


def audit_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per text column of each table: rows, filled rows, leaking rows,
    findings and their rules.

    Each value, and each element of an array, is scanned by itself.  The values
    of all tables go through one scan where they are stored; only findings
    leave it, with the number of their row."""
    counts, values = [], []
    for table, df in tables.items():
        texts = {f.name: F.col(f"`{f.name}`") if isinstance(f.dataType, T.ArrayType) else F.array(f"`{f.name}`")
                 for f in text_columns(df)}
        if not texts:
            continue
        name = F.lit(table).alias("table_name")
        filled = (F.count_if(F.exists(t, lambda x: x != "")).alias(f"_{i}") for i, t in enumerate(texts.values()))
        counts.append(df.agg(F.count("*").alias("n_rows"), *filled).select(name, F.inline(F.array(*(
            F.struct(F.lit(column).alias("column_name"), F.col("n_rows"), F.col(f"_{i}").alias("n_filled"))
            for i, column in enumerate(texts))))))
        values.append(df.select(name, F.monotonically_increasing_id().alias("_row"), F.inline(F.array(*(
            F.struct(F.lit(column).alias("column_name"), t.alias("_texts")) for column, t in texts.items())))))
    column = ["table_name", "column_name"]
    each = reduce(DataFrame.unionByName, values).select(*column, "_row", F.explode("_texts").alias("_value"))
    found = scan_secrets(each, "_value", [*column, "_row"], REGISTRY_RULES).groupBy(*column, "_row").agg(
        F.count("*").alias("n"), F.collect_set("rule_id").alias("rules")).groupBy(*column).agg(
        F.count("*").alias("n_leaking_rows"), F.sum("n").alias("n_findings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("rules")))).alias("rule_ids"))
    none = F.array().cast("array<string>")
    return reduce(DataFrame.unionByName, counts).join(found, column, "left").fillna(
        0, ["n_leaking_rows", "n_findings"]).withColumn("rule_ids", F.coalesce("rule_ids", none))


def warehouse_column_audit(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Which text columns of which tables hold credentials, in how many rows and of which kinds."""
    return audit_columns({name: spark.read.parquet(table_path(base_dir, name)) for name in tables})
