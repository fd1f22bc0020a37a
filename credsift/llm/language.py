"""Language identification that weighs a text against what its page and host declare."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credsift.llm.rows import flat_bytes, keyed, slices, stored

#: Three-byte sequences are counted in this many hashed cells.
CELLS = 1 << 16

#: At most so many labelled documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 500

#: Languages that are learned and compared at a time; this bounds a worker's memory, not their number.
BLOCK = 100

#: Texts in no known language that are expected for each text in one.
UNKNOWN = 0.01

#: Counts that a wider level of the host hierarchy adds to a narrower one.
PRIOR_WEIGHT = 20.0

# Letters as they are, other ASCII as a blank; bytes of longer characters are kept.
_CLASS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def _cells(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every three bytes in a row that begin with a letter's, and each text's first."""
    x = _CLASS[data]
    if len(x) < 3:
        return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
    mixed = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761) >> np.uint32(16)
    use = x[:-2] != 32
    for end in bounds[1:-1]:
        use[max(0, end - 2): end] = False
    places = np.flatnonzero(use)
    return mixed[places], np.searchsorted(places, bounds)


def _spaced(text: str) -> Column:
    """Lower case, with blanks at the end so that each letter begins three bytes."""
    return F.concat(F.lower(text), F.lit("  "))


def learn(labelled: DataFrame, labels: list[str], per_language: int = SAMPLE_PER_LANGUAGE) -> np.ndarray:
    """The log probability of each cell in each language of ``labels``, from ``(row, text, label)``.

    Learns from a bounded sample: the ``per_language`` documents of each label
    whose keys have the smallest hashes, read whole."""
    nth = F.row_number().over(Window.partitionBy("label").orderBy(F.xxhash64("row"), "row"))
    keys = labelled.filter(F.col("label").isin(labels)).select("row", "label").withColumn("nth", nth).filter(
        F.col("nth") <= per_language).select("row")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(labels), CELLS), np.int64)
        for batch in (s for b in batches for s in slices(b, "text")):
            cells, first = _cells(*flat_bytes(batch.column("text")))
            for i, label in enumerate(batch.column("label").to_pylist()):
                totals[labels.index(label)] += np.bincount(cells[first[i]: first[i + 1]], minlength=CELLS)
        at = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(totals[at])], names=["label", "cell", "n"])

    sample = labelled.select("row", _spaced("text").alias("text"), "label").join(F.broadcast(keys), "row")
    counts = np.full((len(labels), CELLS), 0.1)
    for label, cell, n in sample.mapInArrow(count, "label int, cell int, n long").groupBy("label", "cell").sum("n").collect():
        counts[label, cell] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Adds ``evidence``: the log likelihood of the whole text in each language,
    and ``letters``, how many letters it rests on.  Each byte is in three cells,
    so a third of their sum counts."""
    names = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            cells, first = _cells(*flat_bytes(batch.column("text")))
            each, sums = np.zeros((len(first) - 1, len(model))), np.zeros(len(cells) + 1)
            for i, weights in enumerate(model):  # one language at a time, so memory does not grow with their number
                np.cumsum(weights[cells], dtype=np.float64, out=sums[1:])
                each[:, i] = (sums[first[1:]] - sums[first[:-1]]) / 3
            evidence = pa.ListArray.from_arrays(np.arange(0, each.size + 1, max(1, len(model)), np.int32)
                                                if len(model) else np.zeros(len(each) + 1, np.int32), each.ravel())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), evidence, pa.array(np.diff(first))], names=[*names, "evidence", "letters"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.drop("text").schema]
    return docs.withColumn("text", _spaced("text")).mapInArrow(score, ", ".join([*kinds, "evidence array<double>", "letters long"]))


def all_evidence(docs: DataFrame, labelled: DataFrame, languages: list[str]) -> DataFrame:
    """``text_evidence`` for any number of languages, a block of them at a time."""
    blocks = [languages[i: i + BLOCK] for i in range(0, len(languages), BLOCK)] or [[]]
    if len(blocks) == 1:
        return text_evidence(docs, learn(labelled, languages))
    parts = [stored(text_evidence(docs if i == 0 else docs.select("row", "text"), learn(labelled, block)), "evidence")
             for i, block in enumerate(blocks)]
    each = reduce(DataFrame.union, (p.select("row", F.lit(i).alias("block"), "evidence") for i, p in enumerate(parts)))
    joined = each.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("block", "evidence"))).alias("parts"))
    return parts[0].drop("evidence").join(joined.select("row", F.flatten("parts.evidence").alias("evidence")), "row")


def _best(scores: str) -> Column:
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def _total(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)


def _counts(scored: DataFrame, by: list[str], n: int, name: str) -> DataFrame:
    """Per key, how many documents each language's text evidence is best for."""
    found = scored.groupBy(*by, "best").count().groupBy(*by).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("best").isNotNull(), F.struct("best", "count")))).alias("found"))
    return found.select(*by, F.transform(F.array_repeat(F.lit(0), n), lambda _, i: F.coalesce(
        F.try_element_at("found", i), F.lit(0))).alias(name))


def _shares(scored: DataFrame, by: list[str], n: int, wider: DataFrame | None) -> DataFrame:
    """Per key, each language's share of the documents, drawn towards the next wider key's."""
    counts = _counts(scored, by, n, "counts")
    if wider is None:
        base = F.array_repeat(F.lit(1.0 / max(1, n)), n)
    else:
        counts, base = counts.join(wider.withColumnRenamed("share", "wide"), by[:-1]), F.col("wide")
    return counts.select(*by, F.zip_with("counts", base, lambda c, w: (c + w * PRIOR_WEIGHT) / (_total("counts") + PRIOR_WEIGHT)).alias("share"))


def identify(df: DataFrame, id_col: str, text_col: str, declared: Column, host: Column, suffix: Column,
             least: float = 0.5) -> DataFrame:
    """``(row, id, language, probability, text_language, accepted)`` for every row.

    Adds up, as logarithms, the text's likelihood in each language, how often
    documents in that language carry this declaration, and the language's
    share among the documents of the host.  A host's shares lean on those of
    its address suffix and these on the whole table's, the more the fewer
    documents it has.  Declarations also serve as labels of the sample that
    the text model is learned from.

    Text in no known language is one more possibility: there every cell is
    equally likely, whatever the host, and declarations are as common as
    everywhere.  A document is rejected when it has no letters or no language
    reaches the probability ``least``.  Null texts count as empty and are rejected, with a
    null language.  A null declaration, host or suffix is a value like others."""
    clean = lambda c: F.coalesce(F.lower(F.trim(c.cast("string"))), F.lit(""))
    primary = F.regexp_extract(clean(declared), "^([a-z]{2,3})(?:[-_].*)?$", 1)
    docs = keyed(df.withColumns({"_declared": primary, "_suffix": clean(suffix), "_host": clean(host)}),
                 id_col, text_col, "_declared", "_suffix", "_host")
    labelled = docs.select("row", "text", F.nullif("_declared", F.lit("")).alias("label"))
    languages = [r[0] for r in labelled.filter("label IS NOT NULL").groupBy("label").count().orderBy(F.desc("count"), "label").collect()]
    n = len(languages)
    scored = stored(all_evidence(docs, labelled, languages).withColumn("best", F.when(F.col("letters") > 0, _best("evidence"))), "evidence")
    everywhere = _shares(scored.withColumn("_all", F.lit(0)), ["_all"], n, None)
    by_suffix = _shares(scored.withColumn("_all", F.lit(0)), ["_all", "_suffix"], n, everywhere)
    by_host = _shares(scored.withColumn("_all", F.lit(0)), ["_all", "_suffix", "_host"], n, by_suffix).drop("_all")
    said = _counts(scored, ["_declared"], n, "said")
    of = _counts(scored.withColumn("_all", F.lit(0)), ["_all"], n, "of").drop("_all")
    reliable = said.join(F.broadcast(of)).select(
        "_declared", F.zip_with("said", "of", lambda s, o: (s + 1) / (o + n + 1)).alias("reliable"),
        ((_total("said") + 1) / (_total("of") + n + 1)).alias("common"))
    joined = scored.join(by_host, ["_suffix", "_host"]).join(reliable, "_declared")
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + F.log(y))
    total = joined.withColumn("score", add(add(F.col("evidence"), F.col("share")), F.col("reliable")))
    unknown = F.log(F.col("common") * UNKNOWN) - F.col("letters") * (math.log(CELLS) / 3)
    top = total.withColumn("unknown", unknown).withColumn("best_score", F.array_max("score")).withColumn("top", F.greatest("best_score", "unknown"))
    sure = top.withColumn("probability", F.when(F.col("letters") > 0, F.exp(F.col("best_score") - F.col("top")) / F.aggregate(
        "score", F.exp(F.col("unknown") - F.col("top")), lambda a, x: a + F.exp(x - F.col("top")))))
    named = lambda i: F.get(F.array(*map(F.lit, languages)).cast("array<string>"), i)
    return sure.select(
        "row", "id", F.when(F.col("letters") > 0, named(_best("score"))).alias("language"), F.coalesce("probability", F.lit(0.0)).alias("probability"),
        named(F.col("best")).alias("text_language"), F.coalesce(F.col("probability") >= least, F.lit(False)).alias("accepted"))


def document_languages(df: DataFrame) -> DataFrame:
    """The language of each corpus document; its source stands for its host."""
    found = identify(df, "doc_id", "text", F.col("lang"), F.col("source"), F.lit(None))
    return found.drop("row").withColumnRenamed("id", "doc_id")


def page_languages(df: DataFrame) -> DataFrame:
    """The language of each web page, from its text without markup, its ``lang``
    attribute, its host and the host's last label."""
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>|&[#\w]{1,9};", " ")
    declared = F.regexp_extract("html", r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([\w-]+)", 1)
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    found = identify(df.withColumn("_text", text), "page_id", "_text", declared, host, F.substring_index(host, ".", -1))
    return found.drop("row").withColumnRenamed("id", "page_id")
