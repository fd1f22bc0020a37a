"""Pieces shared by the table jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from credsift.rules import CURATED_RULES

# Jobs over the operational tables report the registry's detectors only.
REGISTRY_RULES = CURATED_RULES

FINDING_COLS = ["rule_id", "match_redacted", "start_offset", "entropy", "confidence"]

HIGH_CONFIDENCE = 0.9


def ratio(num, den):
    """num / den as a double, NULL when den is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def normalise_visibility(col):
    return F.lower(F.trim(col))


def normalise_environment(col):
    env = F.lower(F.trim(col))
    return F.when(env == "production", F.lit("prod")).otherwise(env)


def test_path(path_col):
    """A path under a 'test' or 'tests' directory, or a file named test_*."""
    p = F.lower(path_col)
    return p.rlike(r"(^|/)tests?(/|$)") | p.rlike(r"(^|/)test_[^/]*$")


def exact_median(df, key: str, value: str, out: str = "median", partitions: int | None = None):
    """Exact median of ``value`` per ``key`` (mean of the two middle values
    for an even count) without holding any one group in a single task.

    Rows are range-partitioned on (key, value), so a large group is cut into
    consecutive chunks; each row's rank in its group is its rank within the
    chunk plus the sizes of the group's earlier chunks (a small table), and
    the one or two middle ranks are picked and averaged."""
    from pyspark.sql.window import Window

    from credsift.sources.sinks import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(key, value).filter(F.col(value).isNotNull())
    # Chunks are read twice; writing them once keeps both reads identical.
    parts = materialize(rows.repartitionByRange(n, key, value).withColumn("_chunk", F.spark_partition_id()),
                        spark, "median_chunks")
    sizes = parts.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    cw = Window.partitionBy(key).orderBy("_chunk")
    sizes = sizes.withColumn("_before", F.sum("_size").over(cw) - F.col("_size")).withColumn(
        "_total", F.sum("_size").over(Window.partitionBy(key)))
    w = Window.partitionBy("_chunk", key).orderBy(value)
    ranked = parts.withColumn("_r", F.row_number().over(w)).join(sizes, [key, "_chunk"])
    ranked = ranked.withColumn("_rank", F.col("_r") + F.col("_before"))
    lo = F.floor((F.col("_total") + 1) / 2)
    hi = F.floor(F.col("_total") / 2) + 1
    middle = ranked.filter((F.col("_rank") == lo) | (F.col("_rank") == hi))
    return middle.groupBy(key).agg(F.avg(value).alias(out))
