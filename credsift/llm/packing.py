"""Packing documents into training sequences of a fixed length with minimum slack."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credsift.llm.bpe import encode_texts
from credsift.llm.rows import stored, task_count


def token_pieces(df: DataFrame, vocabulary_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(row, doc_id, piece, start, length, ids)``: each document's ids and an
    end id, cut only where they exceed ``capacity``.  All pieces of a cut
    document but the first are full."""
    ids = F.concat("ids", F.lit(end_id.to_bytes(4, "little")))
    n = F.octet_length("ids").cast("long") / 4
    whole = encode_texts(df, vocabulary_file).select("row", F.col("id").alias("doc_id"), ids.alias("ids"))
    sized = whole.withColumn("n", n.cast("long")).withColumn(
        "first", (F.col("n") - 1) % capacity + 1).withColumn("pieces", F.ceil(F.col("n") / capacity).cast("int"))
    cut = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    start = F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(F.col("first") + (F.col("piece") - 1) * F.lit(capacity).cast("long"))
    length = F.when(F.col("piece") == 0, F.col("first")).otherwise(F.lit(capacity).cast("long"))
    return cut.select("row", "doc_id", "piece", start.alias("start"), length.alias("length"), "ids").withColumn(
        "ids", F.expr("substring(ids, CAST(start * 4 + 1 AS INT), CAST(length * 4 AS INT))"))


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """The lengths, each no more often than counted, whose sum is closest to ``room`` from below.

    A bit set holds every sum that can be reached; taking in copies of one more
    length shifts and merges it.  Walking back through the sets finds the lengths."""
    sums, steps, full = 1, [], 1 << room
    mask = (full << 1) - 1
    for length in np.flatnonzero(counts[: room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left and not sums & full:
            take = min(take, left)
            steps.append((sums, length, take))
            sums |= sums << length * take & mask
            left, take = left - take, take * 2
        if sums & full:
            break
    at, chosen = sums.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            chosen += [length] * take
            at -= length * take
    return chosen


def bin_patterns(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fills bins until no length is left: patterns of lengths, and how many bins have each.

    Every bin takes the longest piece that is left and then the fullest
    combination for the rest of its room.  The same combination is repeated
    while the counts last, so the work depends on the number of different
    lengths, not on the number of pieces."""
    counts, patterns = counts.copy(), []
    longest = capacity
    while True:
        while longest and not counts[longest]:
            longest -= 1
        if not longest:
            return patterns
        counts[longest] -= 1
        pattern = [longest, *fullest(counts, capacity - longest)]
        counts[longest] += 1
        lengths, uses = np.unique(pattern, return_counts=True)
        bins = int((counts[lengths] // uses).min())
        counts[lengths] -= bins * uses
        patterns.append((pattern, bins))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored ``(row, piece, length, ...)``.

    Only the count of each length, at most ``capacity`` numbers, is gathered
    to plan the bins.  Pieces of one length are then numbered in parallel:
    within hash chunks of rows, and by the chunks' counts across them.  A
    length that most pieces share is dealt out like any other."""
    spark = pieces.sparkSession
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    slots, sequence, used = [], 0, np.zeros(capacity + 1, np.int64)
    for pattern, bins in bin_patterns(counts, capacity):
        offset, places = 0, {}
        for length in pattern:
            places.setdefault(length, []).append(offset)
            offset += length
        for length, offsets in places.items():
            upto = int(used[length]) + bins * len(offsets)
            slots.append((length, int(used[length]), upto, sequence, offsets))
            used[length] = upto
        sequence += bins
    plan = spark.createDataFrame(slots, "length long, from long, upto long, sequence long, offsets array<int>")

    chunks = task_count(spark)
    dealt = pieces.withColumn("chunk", F.pmod(F.xxhash64("row", "piece"), F.lit(chunks)))
    inside = dealt.repartition(chunks, "chunk").withColumn(
        "nth", F.row_number().over(Window.partitionBy("chunk", "length").orderBy("row", "piece")) - 1)
    before = Window.partitionBy("length").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = dealt.groupBy("length", "chunk").count().select(
        "length", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = inside.join(earlier, ["length", "chunk"]).withColumn("nth", F.col("nth") + F.col("earlier"))
    found = numbered.join(F.broadcast(plan.withColumnRenamed("length", "plan_length")),
                          F.expr("length = plan_length AND nth >= `from` AND nth < upto"))
    place = F.col("nth") - F.col("from")
    return found.select(
        *pieces.columns, (F.col("sequence") + F.floor(place / F.size("offsets"))).alias("sequence_id"),
        F.expr("CAST(offsets[CAST((nth - `from`) % size(offsets) AS INT)] AS LONG)").alias("offset"))


def pack_documents(df: DataFrame, vocabulary_file: str, capacity: int = 2048) -> DataFrame:
    """Where each piece of each document goes in as few sequences as possible.

    A document is its token ids and then id 0.  Only documents of more than
    ``capacity`` ids are cut.  Null and empty texts are one id 0.  Repeated
    rows and rows with a null id are packed like others; an empty table gives
    no rows."""
    pieces = token_pieces(df, vocabulary_file, capacity)
    slim = stored(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32"), "pieces")
    return pack(slim, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
