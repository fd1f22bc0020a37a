"""Neighbours and running sums in groups of any size.

A window over a group puts the whole group into one task.  Here rows are
range-partitioned on (keys, order) instead, so a large group is cut into
consecutive chunks over many tasks, and what a chunk needs from the others
comes from a small table with one row per group and chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.sources.sinks import materialize


def _chunks(rows: DataFrame, keys: list[str], order: str, partitions: int | None) -> DataFrame:
    """The rows with the ``_chunk`` they belong to.

    Chunks are read twice; they are written once so that both reads see the
    same ones."""
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = rows.repartitionByRange(n, *keys, order).withColumn("_chunk", F.spark_partition_id())
    return materialize(parts, spark, "ordered_chunks")


def with_neighbours(rows: DataFrame, keys: list[str], order: str, partitions: int | None = None) -> DataFrame:
    """Adds ``prev_<order>`` and ``next_<order>``: the values of ``order`` before
    and after each row's own in its group, NULL at the ends.

    Keys must not be NULL, and ``order`` must be unique in a group."""
    parts = _chunks(rows, keys, order, partitions)
    w = Window.partitionBy("_chunk", *keys).orderBy(order)
    local = parts.withColumn("_prev", F.lag(order).over(w)).withColumn("_next", F.lead(order).over(w))
    bounds = parts.groupBy(*keys, "_chunk").agg(F.min(order).alias("_lo"), F.max(order).alias("_hi"))
    cw = Window.partitionBy(*keys).orderBy("_chunk")
    bounds = bounds.withColumn("_prev_hi", F.lag("_hi").over(cw)).withColumn("_next_lo", F.lead("_lo").over(cw))
    out = local.join(bounds, [*keys, "_chunk"])
    before = F.when(F.col(order) == F.col("_lo"), F.col("_prev_hi")).otherwise(F.col("_prev"))
    after = F.when(F.col(order) == F.col("_hi"), F.col("_next_lo")).otherwise(F.col("_next"))
    return out.select(*rows.columns, before.alias(f"prev_{order}"), after.alias(f"next_{order}"))


def running_sum(rows: DataFrame, keys: list[str], order: str, amount: Column, out: str,
                partitions: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``amount`` over the group's rows up to this one.

    An amount of 1 numbers the rows.  Keys must not be NULL, and ``order`` must
    be unique in a group."""
    parts = _chunks(rows.withColumn("_amount", amount), keys, order, partitions)
    w = Window.partitionBy("_chunk", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = parts.groupBy(*keys, "_chunk").agg(F.sum("_amount").alias("_sum"))
    earlier = F.sum("_sum").over(Window.partitionBy(*keys).orderBy("_chunk")) - F.col("_sum")
    sums = sums.select(*keys, "_chunk", earlier.alias("_earlier"))
    local = parts.withColumn("_local", F.sum("_amount").over(w))
    return local.join(sums, [*keys, "_chunk"]).select(*rows.columns, (F.col("_local") + F.col("_earlier")).alias(out))
