"""Search texts for the exact values of known credentials.

Detection rules miss credentials without a telling form.  Those that the
configuration uses are known, so every text can be searched for them verbatim.
All values of a block are found in one pass over a text.  Blocks have a fixed
size, which bounds what is sent to the workers; more values mean more passes.
Values are never written, and results carry digests only.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.operators.scan import scan_secrets
from credsift.plans.chat import chat_findings
from credsift.plans.common import REGISTRY_RULES
from credsift.plans.config import entry_line
from credsift.plans.logs import first_arrivals, log_findings
from credsift.plans.repos import file_findings
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

BLOCK_BYTES = 32 << 20
PLACE = ["source", "place_id", "edit_seq"]
SPAN = ["secret_start", "secret_end"]
TEXTS = {  # table: source, id, text
    "log_lines": ("logs", "line_id", "message"),
    "source_files": ("files", "file_id", "content"),
    "chat_messages": ("chat", "msg_id", "body"),
    "pastes": ("pastes", "paste_id", "body"),
}
HIT = "secret_hash string, start_offset int, secret_start int, secret_end int"


def configured_values(config: DataFrame) -> DataFrame:
    """Distinct secrets of configuration entries, in the clear: not to be written or shown."""
    lines = config.withColumn("_line", entry_line())
    found = scan_secrets(lines, "_line", ["_line"], REGISTRY_RULES, extras=tuple(SPAN))
    return found.select(F.expr("substring(_line, secret_start + 1, secret_end - secret_start)").alias("value")).distinct()


def _occurrences(text: str, values: ahocorasick.Automaton) -> Iterator[tuple[str, int, int, int]]:
    """(digest, byte offset, first character, end) of each value in the text, overlapping ones too."""
    found = sorted((end + 1 - size, end + 1, digest) for end, (size, digest) in values.iter(text))
    at = offset = 0
    for start, end, digest in found:
        offset += len(text[at:start].encode())
        at = start
        yield digest, offset, start, end


def find_values(texts: DataFrame, values: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every occurrence of ``values`` (``value``) in the last column of ``texts``.

    Returns the other columns, the value's digest, its byte offset and its
    characters' range.  NULL and empty texts and values give no rows."""
    spark = texts.sparkSession
    *ids, column = texts.columns
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema[:-1]] + [HIT])
    values = values.filter("value != ''")
    size = values.agg(F.sum(F.octet_length("value") + 64)).first()[0] or 0
    blocks = math.ceil(size / block_bytes)

    def search(block):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = ahocorasick.Automaton()
            for value in block.value:
                automaton.add_word(value, (len(value), hashlib.sha256(value.encode()).hexdigest()))
            automaton.make_automaton()
            for batch in batches:
                hits = [(*row[:-1], *hit) for row in batch.itertuples(index=False, name=None) for hit in _occurrences(row[-1], automaton)]
                yield pd.DataFrame(hits, columns=[*ids, "secret_hash", "start_offset", *SPAN]).astype(object)
        return run

    found = []
    for i in range(blocks):
        members = values.filter(F.pmod(F.xxhash64("value"), F.lit(blocks)) == i)
        block = spark.sparkContext.broadcast([r.value for r in members.collect()])
        found.append(texts.filter(F.col(column) != "").mapInPandas(search(block), schema))
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], schema)


def with_recognised(hits: DataFrame, findings: DataFrame) -> DataFrame:
    """Adds whether the secret of one finding in the same text covers the hit.

    In order of their first characters, a hit is covered when some finding up
    to there ends no earlier; so hits and findings are not paired."""
    ends = findings.select(*PLACE, "secret_start", F.col("secret_end").alias("_end"))
    w = Window.partitionBy(*PLACE).orderBy("secret_start").rangeBetween(Window.unboundedPreceding, 0)
    both = hits.unionByName(ends, allowMissingColumns=True).withColumn("_end", F.max("_end").over(w))
    return both.filter("secret_hash IS NOT NULL").withColumn(
        "recognised", F.coalesce(F.col("_end") >= F.col("secret_end"), F.lit(False))).drop("_end")


def known_secret_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where credentials used in configuration stand verbatim in logs, files,
    chat and pastes, also where no rule recognises them."""
    tables = {name: read_table(spark, base_dir, name) for name in TEXTS}

    def place(df: DataFrame, name: str) -> list:
        source, key, _ = TEXTS[name]
        edit = F.col("edit_seq") if "edit_seq" in df.columns else F.lit(None).cast("int")
        return [F.lit(source).alias("source"), F.col(key).alias("place_id"), edit.alias("edit_seq")]

    def copy(name: str):  # only log lines have copies that arrived at different times
        return (F.col("ingested_at") if name == "log_lines" else F.lit(None).cast("timestamp")).alias("copy")

    texts = reduce(DataFrame.unionByName, (
        df.select(*place(df, name), copy(name), F.col(TEXTS[name][2]).alias("text")) for name, df in tables.items()))
    hits = materialize(find_values(texts, configured_values(read_table(spark, base_dir, "config_entries"))), spark, "known_secrets")
    lines = hits.filter("source = 'logs'").select(F.col("place_id").alias("line_id")).distinct()
    first = first_arrivals(tables["log_lines"].join(lines, "line_id", "left_semi")).select(
        F.lit("logs").alias("source"), F.col("line_id").alias("place_id"), F.col("ingested_at").alias("copy"))
    hits = hits.filter("source != 'logs'").unionByName(hits.join(first, ["source", "place_id", "copy"], "left_semi"))
    hits = hits.drop("copy").distinct()
    pastes = scan_secrets(tables["pastes"], "body", ["paste_id"], REGISTRY_RULES, extras=tuple(SPAN))
    found = {"log_lines": log_findings(tables["log_lines"], extras=tuple(SPAN)), "pastes": pastes,
             "source_files": file_findings(tables["source_files"], extras=tuple(SPAN)),
             "chat_messages": chat_findings(tables["chat_messages"], extras=tuple(SPAN))}
    findings = reduce(DataFrame.unionByName, (df.select(*place(df, name), *SPAN) for name, df in found.items()))
    return with_recognised(hits, findings).select("secret_hash", *PLACE, "start_offset", "recognised")
