"""Exact duplicates by splitting documents on successive bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import keyed, stored

#: Bytes that the first split looks at, and how many times wider each later one is.
FIRST_DIGIT, WIDEN = 32, 16

#: Bits of the map that marks likely copies: 8 MB, whatever the number of documents.
MARKS = 1 << 26


def without_spaces(text: str) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def marked(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``texts`` whose key ``row`` is in ``rows``, and few others.

    A map of ``MARKS`` bits is broadcast, one for each hashed key in ``rows``, so
    that other texts stay where they are read.  Keys may share a bit: an exact
    join must follow."""
    place = F.pmod(F.xxhash64("row"), F.lit(MARKS)) + 1
    bucket, position = F.call_function("bitmap_bucket_number", place), F.call_function("bitmap_bit_position", place)
    marks = rows.select(bucket.alias("bucket"), position.alias("position")).groupBy("bucket").agg(
        F.call_function("bitmap_construct_agg", F.col("position")).alias("marks"))
    byte = F.conv(F.hex(F.expr("substring(marks, cast(position div 8 as int) + 1, 1)")), 16, 10).cast("int")
    at = texts.withColumn("bucket", bucket).withColumn("position", position)
    return at.join(F.broadcast(marks), "bucket").filter(
        F.call_function("getbit", byte.cast("long"), (F.col("position") % 8).cast("int")) == 1).select(*texts.columns)


def exact_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, keep_id, group_size, kept, text_sha256)`` for every row.

    Texts are equal when they are identical without their white space.  Of
    equal texts the one with the most characters stays, then the one with the
    smallest id (null last).  Null text counts as empty, and texts without
    other characters than white space are equal to it.

    The documents are radix-sorted from the front, as far as needed: first
    split by length and leading bytes, then by the next, ever wider, run of
    bytes.  A group leaves when it has one member or its texts have ended, so
    unique documents are settled by their first bytes, and only likely copies
    carry their text on.  Those are marked in a map of fixed size, so that the
    other texts are never shuffled.  Splitting counts groups before the shuffle; the join
    that hands a group's number back can be divided where one group is large.
    """
    docs = keyed(df, id_col, text_col)
    body = docs.withColumn("body", without_spaces("text").cast("binary"))
    heads = stored(body.select(
        "row", "id", F.char_length("text").alias("chars"), F.octet_length("body").alias("size"),
        F.substring("body", 1, FIRST_DIGIT).alias("digit"), F.sha2("body", 256).alias("text_sha256")), "heads")

    keep = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), "id", "row"))
    split = lambda rows, by: rows.join(
        rows.groupBy(*by).agg(F.count("*").alias("n"), keep.alias("keep")).filter("n > 1"), by)

    likely = stored(split(heads.drop("text_sha256"), ["size", "digit"]).drop("digit"), "split")
    settled, done = [likely.filter(F.col("size") <= FIRST_DIGIT)], FIRST_DIGIT
    rest = likely.filter(F.col("size") > FIRST_DIGIT).withColumn("group", F.col("keep.row")).drop("n", "keep")
    rest = rest.hint("merge").join(marked(body.select("row", F.expr(f"substring(body, {done + 1})").alias("body")), rest), "row")
    width = FIRST_DIGIT * WIDEN
    while not (settled and likely.filter(F.col("size") > done).isEmpty()):
        digits = stored(rest.withColumn("digit", F.substring("body", 1, width)).withColumn(
            "body", F.expr(f"substring(body, {width + 1})")), "digits")
        likely, done = stored(split(digits, ["group", "digit"]).drop("digit"), "split"), done + width
        settled.append(likely.filter(F.col("size") <= done))
        rest = likely.filter(F.col("size") > done).withColumn("group", F.col("keep.row")).drop("n", "keep")
        width *= WIDEN
    groups = reduce(DataFrame.unionByName, [s.select("row", "n", "keep") for s in settled])
    return heads.join(groups, "row", "left").select(
        "row", "id", F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def copy_decisions(df: DataFrame) -> DataFrame:
    """Per document, which of its exact copies stays, and whether it is that one."""
    return exact_groups(df).drop("row").withColumnRenamed("id", "doc_id")
