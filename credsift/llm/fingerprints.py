"""Document fingerprints whose agreement estimates weighted Jaccard similarity."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credsift.llm.rows import keyed, task_count

#: Samples in a fingerprint.
SAMPLES = 128

#: Arrivals looked at for each sample of a text, on average: none comes in one of 500 million.
DEPTH = 20

#: Ranges for each task of an ordinary shuffle: counted words take several times the room of text.
FINER = 8

#: Of 2**53 equally likely numbers, how many stand for at most 0, 1, 2, ... arrivals where one is expected.
_AT_MOST = [round(2**53 * sum(1 / math.factorial(i) for i in range(k + 1)) / math.e) for k in range(17)]


def signatures(texts: DataFrame, key: list[str], text_cols: list[str]) -> DataFrame:
    """The samples of each text's words, weighted by how often each occurs.

    Every occurrence of a word, told apart by its number, competes in each of
    ``SAMPLES`` independent samples, and the earliest to arrive wins.  So two
    texts agree in a sample with the probability of their weighted Jaccard
    similarity, and a word wins in proportion to its weight.

    Arrivals are a Poisson process drawn from hashes: in each round an
    occurrence arrives once on average, each time in a random sample.  That is
    the same as a process of its own in every sample, but late arrivals, which
    cannot win, need not be drawn: a text gets as many rounds as bring
    ``DEPTH`` arrivals to a sample.  A sample holds its number and names the
    winner.  ``texts`` must be partitioned by the first key column; then
    nothing here is shuffled."""
    words = F.explode(F.array(*(F.struct(F.lit(i).alias("which"), F.array_remove(F.split(c, r"[\x20\x09-\x0D]+"), "").alias("words"))
                                for i, c in enumerate(text_cols))))
    each = texts.select(*key, words.alias("t")).select(*key, F.col("t.which").alias("which"), F.col("t.words").alias("words"))
    rounds = F.ceil(F.lit(float(DEPTH * SAMPLES)) / F.size("words"))
    words = each.select(*key, "which", rounds.alias("rounds"), F.explode("words").alias("word"))
    counts = words.groupBy(*key, "which", "rounds", F.xxhash64("word").alias("term")).count()
    turns = counts.select(*key, "which", "rounds", "term", F.explode(F.sequence(F.lit(0), F.col("count") * F.col("rounds") - 1)).alias("turn"))
    drawn = turns.select(*key, "which", F.pmod("turn", "rounds").alias("round"),
                         F.xxhash64("term", F.pmod("turn", "rounds"), F.floor(F.col("turn") / F.col("rounds"))).alias("seed"))
    chance = F.shiftrightunsigned("seed", 11)
    times = F.lit(len(_AT_MOST))
    for k, most in reversed(list(enumerate(_AT_MOST))):
        times = F.when(chance < most, k).otherwise(times)
    arrivals = drawn.filter(chance >= _AT_MOST[0]).select(*key, "which", "round", "seed", F.explode(F.sequence(F.lit(1), times)).alias("nth"))
    placed = arrivals.select(*key, "which", "round", F.xxhash64("seed", "nth").alias("bits"))
    moment = F.shiftleft("round", 51).bitwiseOR(F.shiftrightunsigned("bits", 13))
    winners = placed.groupBy(*key, "which", F.col("bits").bitwiseAND(F.lit(SAMPLES - 1)).cast("int").alias("sample")).agg(F.min(moment).alias("first"))
    sample = F.shiftleft("sample", 16).bitwiseOR(F.col("first").bitwiseAND(F.lit(0xFFFF)).cast("int"))
    return winners.groupBy(*key).agg(*(
        F.sort_array(F.collect_list(F.when(F.col("which") == i, sample))).alias(f"{c}_samples") for i, c in enumerate(text_cols)))


def likeness(a: str, b: str) -> Column:
    """The share of samples, of those that either text has, with the same winner.
    Two texts without words are alike."""
    filled = F.array_union(F.transform(a, lambda x: F.shiftright(x, 16)), F.transform(b, lambda x: F.shiftright(x, 16)))
    return F.when(F.size(filled) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(filled))


def as_text(samples: str) -> Column:
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), 6, "0")), "")


def in_ranges(docs: DataFrame, order: str) -> tuple[DataFrame, Column]:
    """Deals rows to ranges of keys so that each row's follower in descending
    order, and the first row's after the last, is in its range.

    Adds ``range`` and ``closes``: a copy of the next range's first row closes
    each range, so ``lead`` over the returned window crosses no border."""
    parts = FINER * task_count(docs.sparkSession)
    points = docs.select(F.percentile_approx(order, [i / parts for i in range(parts)], 10_000)).first()[0] or []
    ranges = docs.withColumn("range", F.size(F.filter(
        F.array(*map(F.lit, sorted(set(points)))).cast("array<long>"), lambda p: F.col(order) >= p)))
    tops = [tuple(r) for r in ranges.groupBy("range").agg(F.max(order)).orderBy(F.desc("range")).collect()]
    closing = docs.sparkSession.createDataFrame(
        [(tops[i][0], tops[(i + 1) % len(tops)][1]) for i in range(len(tops))], "range int, top long")
    ends = docs.join(F.broadcast(closing), F.col(order) == F.col("top")).drop("top")
    both = ranges.withColumn("closes", F.lit(False)).unionByName(ends.withColumn("closes", F.lit(True)))
    # The join below needs keys that are not null; asked for here, one shuffle serves both of its sides.
    dealt = both.filter(F.col("range").isNotNull() & F.col(order).isNotNull()).repartition(parts, "range")
    return dealt, Window.partitionBy("range").orderBy("closes", F.desc(order))


def fingerprint_pairs(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's fingerprint beside those of an edited text and of the next document.

    The edited text has the last half of its characters replaced by the first
    characters of the next document in descending id order.  Null text counts
    as empty, and a text without words has the empty fingerprint.  Rows with
    null or repeated ids are documents of their own, in the order they are
    read."""
    docs, following = in_ranges(keyed(df, id_col, text_col), "row")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = docs.withColumn("next_text", F.lead("text").over(following)).withColumn("edited", F.when(~F.col("closes"), F.concat(
        F.left("text", F.char_length("text") - half), F.left("next_text", half))))
    key = ["range", "row", "closes", "id"]
    samples = signatures(edited, key, ["text", "edited"]).drop("id")
    texts = edited.select(*key, F.char_length("text").cast("long").alias("n_chars"),
                          F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    signed = texts.join(samples, ["range", "row", "closes"], "left")
    none = F.array().cast("array<int>")
    for c in ("text_samples", "edited_samples"):
        signed = signed.withColumn(c, F.coalesce(c, none))
    return signed.withColumn("next_samples", F.lead("text_samples").over(following)).filter(~F.col("closes")).select(
        F.col("id").alias(id_col), "n_chars", "edited_sha256",
        as_text("text_samples").alias("fingerprint"), as_text("edited_samples").alias("edited_fingerprint"),
        likeness("text_samples", "edited_samples").alias("near_edited"),
        likeness("text_samples", "next_samples").alias("near_next"))
