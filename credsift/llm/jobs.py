"""The corpus jobs over a folder of tables; each reads whole tables.

``TOKENIZER_DIR`` names the folder of vocabulary files on every machine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from credsift.llm import bpe, exact, fingerprints, language, near_duplicates, ngram_model, packing, repeated_bytes, repeated_words, simhash, vector_codes, warc


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word runs, as classes."""
    return near_duplicates.document_classes(_table(spark, base_dir, "documents"))


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes and decodes every document, to prove a tokenised corpus complete."""
    return bpe.token_digests(_table(spark, base_dir, "documents"), vocabulary_file())


def repeated_word_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What documents keep without 35-word passages that stand elsewhere too."""
    return repeated_words.word_removals(_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays of each group that differs in white space only."""
    return exact.copy_decisions(_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document goes in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), vocabulary_file())


def repeated_byte_removals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What documents keep without 200-byte strings that stand elsewhere too."""
    return repeated_bytes.byte_removals(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes web pages to indexed archives and reports the records read back."""
    return warc.archive_pages(_table(spark, base_dir, "pages"))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is to a model of the corpus, six sevenths of it learned from."""
    return ngram_model.score_texts(_table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of documents, and how they react to edited and other texts."""
    return fingerprints.fingerprint_pairs(_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, and whether it is sure enough to keep it."""
    return language.document_languages(_table(spark, base_dir, "documents"))


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each web page, from text, markup, address and host."""
    return language.page_languages(_table(spark, base_dir, "pages"))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embeddings as eight-part codes, with what each one loses."""
    return vector_codes.coded_vectors(_table(spark, base_dir, "embeddings"))


def near_fingerprint_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose fingerprints differ in few bits, directly or through others."""
    return simhash.linked_documents(_table(spark, base_dir, "documents"))
