"""Near-duplicate texts by the Hamming distance of 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import SPACES, flat_bytes, slices, stored, word_spans
from credsift.operators.components import connected_components

#: Segments that a fingerprint is cut into; the last is followed by the first.
SEGMENTS = 8

#: Segments of a chain that fingerprints are brought together by.
CHAIN = 5

#: Fingerprints of one bucket that are compared with one another, or with as many others, in one task.
BLOCK = 1 << 15

#: Shingles hashed at once, and rows of a bucket that are compared one distance apart at a time.
CHUNK, SMALL = 1 << 16, 16

_LOWER = np.array([b + 32 if 65 <= b <= 90 else 32 if b in SPACES else b for b in range(256)], np.uint8)


def majority_bits(texts: pa.Array, words: int) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if it is set in over half the
    hashes of the text's runs of ``words`` words, joined by one space."""
    data, bounds = flat_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    counts = np.diff(first)
    last = np.zeros(len(data) + 1, bool)
    last[bounds] = True
    kept = ~np.isin(data, list(SPACES))
    kept[ends[~last[ends]]] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    joined, starts, ends = _LOWER[data[kept]].tobytes(), place[starts], place[ends]

    runs = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    owner = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(len(owner)) + np.repeat(first[:-1] - np.cumsum(runs) + runs, runs)
    end = np.minimum(begin + words, first[1:][owner]) - 1
    ones = np.zeros((len(counts), 64), np.int64)
    for i in range(0, len(owner), CHUNK):
        spans = zip(starts[begin[i: i + CHUNK]].tolist(), ends[end[i: i + CHUNK]].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        text = owner[i: i + CHUNK]
        at = np.flatnonzero(np.diff(text, prepend=-1))
        ones[text[at]] += np.add.reduceat(bits, at, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > runs[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def budgets(distance: int) -> list[int]:
    """How many bits may differ in the first 1, 2, ... segments of a chain."""
    return [n * distance // SEGMENTS for n in range(1, SEGMENTS + 1)]


def segment_mask(segments: list[int]) -> int:
    width = 64 // SEGMENTS
    return sum(((1 << width) - 1) << (s % SEGMENTS * width) for s in segments)


def bucket_masks(distance: int) -> list[tuple[int, int]]:
    """``(start, mask)``: bits that must be equal for a chain to keep within its budgets.

    If two fingerprints differ in at most ``distance`` bits, then from some
    segment on every chain of consecutive segments keeps within its share of
    that distance.  A differing segment takes a bit at least, so such a chain
    has a least number of equal segments; each way to place them is a mask."""
    most = budgets(distance)
    assert most[0] == 0, "the distance must be less than the number of segments"
    different = most[CHAIN - 1]
    within = [d for d in combinations(range(1, CHAIN), different) if all(sum(s < n for s in d) <= most[n - 1] for n in range(1, CHAIN + 1))]
    return [(start, segment_mask([start + s for s in range(CHAIN) if s not in d])) for start in range(SEGMENTS) for d in within]


def _near(distance: int):
    """Tells which differences (of bits) may link, given where their chains start."""
    most = budgets(distance)
    masks = np.array([[segment_mask(list(range(s, s + n))) for n in range(1, SEGMENTS + 1)] for s in range(SEGMENTS)], np.uint64)

    def near(differences: np.ndarray, start: np.ndarray | int) -> np.ndarray:
        left = np.arange(len(differences))
        for n in range(2, SEGMENTS + 1):
            at = start if np.isscalar(start) else start[left]
            left = left[np.bitwise_count(differences[left] & masks[at, n - 1]) <= most[n - 1]]
        return left

    return near


def _linked(distance: int, starts: list[int]):
    """Links that connect what is near in each bucket; rows arrive sorted by bucket."""
    near, starts = _near(distance), np.array(starts)

    def spread(bits: np.ndarray, start: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """From one fingerprint to the next that is near: whatever has been reached is not compared again."""
        while len(bits):
            reached, bits = [bits[0]], bits[1:]
            while reached and len(bits):
                one = reached.pop()
                found = near(bits ^ one, start)
                if len(found):
                    yield np.full(len(found), one), bits[found]
                    reached.extend(bits[found])
                    bits = np.delete(bits, found)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows of whole buckets: numbers that tell buckets apart, masks, fingerprints."""
        held, names = [], ("mask", "key", "low", "high", "bits")
        for batch in batches:
            rows = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held or [np.zeros(0, np.int64)] * 5, names)]
            new = np.any([np.diff(r) != 0 for r in rows[:4]], axis=0)
            upto = int(np.flatnonzero(new)[-1]) + 1 if new.any() else 0
            if upto:
                yield np.concatenate([[0], np.cumsum(new[: upto - 1])]), rows[0][:upto], rows[4][:upto].view(np.uint64)
            held = [r[upto:] for r in rows]
        if held and len(held[0]):
            yield np.zeros(len(held[0]), np.int64), held[0], held[4].view(np.uint64)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, mask, bits in buckets(batches):
            sizes = np.bincount(bucket)
            small = np.flatnonzero((sizes[bucket] > 1) & (sizes[bucket] <= SMALL))
            pairs = []
            for step in range(1, SMALL):
                here, there = small[:-step], small[step:]
                same = bucket[here] == bucket[there]
                here, there = here[same], there[same]
                if not len(here):
                    break
                found = near(bits[here] ^ bits[there], starts[mask[here]])
                pairs.append((bits[here[found]], bits[there[found]]))
            ends = np.cumsum(sizes)
            for b in np.flatnonzero(sizes > SMALL):
                i = ends[b] - sizes[b]
                pairs.extend(spread(np.unique(bits[i: ends[b]]), int(starts[mask[i]])))
            if pairs:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return link


def near_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that connect the different values of column ``bits`` that
    differ in at most ``distance`` bits, directly or through others.

    Fingerprints meet in buckets of 24 equal bits.  The members of a crowded
    bucket are dealt to blocks, and each pair of blocks is compared apart."""
    masks = bucket_masks(distance)
    signed = [m - (1 << 64) if m >> 63 else m for _, m in masks]
    options = F.array(*(F.struct(F.lit(i).cast("long").alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    placed = prints.select("bits", F.inline(options))
    crowded = placed.groupBy("mask", "key").count().filter(F.col("count") > BLOCK)
    crowded = stored(crowded.select("mask", "key", F.ceil(F.col("count") / BLOCK).alias("blocks")), "crowded-buckets")
    if crowded.isEmpty():
        dealt = placed.withColumn("low", F.lit(0).cast("long")).withColumn("high", F.lit(0).cast("long"))
    else:
        blocks: Column = F.coalesce("blocks", F.lit(1).cast("long"))
        own = F.pmod(F.xxhash64("bits"), blocks)
        dealt = placed.join(crowded, ["mask", "key"], "left").select(
            "mask", "key", "bits", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")).select(
            "mask", "key", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    bucket = ["mask", "key", "low", "high"]
    return dealt.select(*bucket, "bits").repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        _linked(distance, [s for s, _ in masks]), "a long, b long")


def fingerprint_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row.

    A text's fingerprint has a bit set where over half the hashes of its runs of
    ``words`` lower-cased words have it.  Texts of fewer words are one run, and
    null, empty and blank texts have the fingerprint zero.  Fingerprints that
    differ in at most ``distance`` bits are linked; a component is named by the
    smallest id that links lead to (null ids don't count).  Repeated rows stay,
    and a very long text is hashed in parts.

    Texts are read once and never shuffled; equal fingerprints are one from then on."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            bits = majority_bits(batch.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits)], names=["id", "bits"])

    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    signed = stored(texts.mapInArrow(sign, f"id {texts.schema['id'].dataType.simpleString()}, bits long"), "fingerprints")
    prints = stored(signed.groupBy("bits").agg(F.min("id").alias("first")), "different-fingerprints")
    linked = connected_components(near_fingerprints(prints, distance)).withColumnRenamed("node", "bits")
    named = stored(prints.join(linked, "bits", "left").withColumn("component", F.coalesce("component", "bits")), "components")
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return signed.join(named.join(first, "component").select("bits", "component_id"), "bits").select(
        "id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def linked_documents(df: DataFrame) -> DataFrame:
    """Per document, its fingerprint and the component of near fingerprints that it is in."""
    return fingerprint_components(df).withColumnRenamed("id", "doc_id")
