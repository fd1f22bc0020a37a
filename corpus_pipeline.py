"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the stage before has kept and
the folder of tables.  It returns documents with the same columns; the last
one returns where each piece of text is packed.  Extra columns are carried
along, null texts count as empty, and rows with null or repeated ids are
documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.llm.exact import exact_groups
from credsift.llm.jobs import vocabulary_file
from credsift.llm.language import identify
from credsift.llm.near_duplicates import near_duplicates
from credsift.llm.packing import pack_documents
from credsift.llm.repeated_bytes import remove_repeated_bytes
from credsift.llm.rows import numbered, stored

ROW = "_document_row"


def _keep(docs: DataFrame, decide: Callable[[DataFrame], DataFrame], keeps: str) -> DataFrame:
    """Documents without those whose decision in column ``keeps`` is false."""
    docs = numbered(docs, "doc_id", ROW)
    dropped = stored(decide(docs).filter(~F.col(keeps)).select(F.col("id").alias(ROW)), "dropped")
    return docs.join(dropped, ROW, "left_anti").drop(ROW)


def _given(docs: DataFrame, name: str) -> Column:
    return F.col(name) if name in docs.columns else F.lit(None)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters or without a language that is likely."""
    return _keep(docs, lambda d: identify(d, ROW, "text", _given(d, "lang"), _given(d, "source"), F.lit(None)), "accepted")


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of those that differ in white space only."""
    return _keep(docs, lambda d: exact_groups(d, ROW), "kept")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near-duplicates."""
    return _keep(docs, lambda d: near_duplicates(d, ROW), "kept")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes and more that stand elsewhere too out of the texts,
    with what is left of characters that a cut has split."""
    docs = numbered(docs, "doc_id", ROW)
    kept = remove_repeated_bytes(docs, ROW, whole_characters=True).select(F.col("id").alias(ROW), F.col("kept").cast("string").alias("text"))
    columns = [F.char_length("text").cast(f.dataType).alias(f.name) if f.name == "n_chars" else F.col(f.name)
               for f in docs.drop(ROW).schema]
    return docs.drop("text").join(kept, ROW).select(*columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 2,048 tokens."""
    return pack_documents(docs, vocabulary_file())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", without_copies),
    ("near-duplicate join", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
