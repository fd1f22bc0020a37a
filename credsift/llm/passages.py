"""Finding passages that stand in a corpus more than once, whole texts long or short.

A passage is a window of units (words or bytes) of a fixed length.  Two equal
windows have the same minimiser, the shorter run of units in them with the
least hash.  So the minimisers are counted first, and only text around those
that occur again is brought together, by minimiser, to be compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import mix, range_hashes, slices, task_count

#: Minimisers, and bytes of text around them, that a task gathers before it passes them on.
MOST_GRAMS, MOST_BYTES = 1 << 18, 1 << 24

_PLACE = np.uint64((1 << 28) - 1)


@dataclass(frozen=True)
class Units:
    """What passages consist of: ``split`` gives the units' hashes and each
    text's first unit for a column of texts, and a function that packs a range of units."""

    window: int
    split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, Callable[[int, int], bytes]]]

    @property
    def gram(self) -> int:
        """Units in a minimiser: half a window, which lines and phrases that are
        merely common seldom fill."""
        return (self.window + 1) // 2


def sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring keys, from running minima
    forwards and backwards within blocks of that width."""
    n = len(keys) - width + 1
    if n <= 0:
        return keys[:0]
    blocks = np.full((-(-len(keys) // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[: len(keys)] = keys
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1: width - 1 + n])


def minimisers(values: np.ndarray, first: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """``(text, hash, at, begin, end)`` of each minimiser: its text, where it
    stands, and the range of units of the consecutive windows that share it."""
    length, gram = units.window, units.gram
    starts = np.arange(max(0, len(values) - gram + 1))
    hashes = range_hashes(values, starts, starts + gram)
    least = sliding_least(hashes & ~_PLACE | starts.astype(np.uint64), length - gram + 1)
    inside = np.zeros(len(least) + 1, np.int64)
    for a, b in zip(first[:-1].tolist(), (first[1:] - length + 1).tolist(), strict=True):
        if b > a:
            inside[a] += 1
            inside[b] -= 1
    windows = np.flatnonzero(np.cumsum(inside[:-1]))
    at = (least[windows] & _PLACE).astype(np.int64)
    texts = np.searchsorted(first, windows, side="right") - 1
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (texts[1:] != texts[:-1])])[: len(at)])
    last = np.append(new[1:], len(at)) - 1
    return texts[new], hashes[at[new]], at[new], windows[new], windows[last] + length if len(new) else new


def recurring(docs: DataFrame, units: Units) -> DataFrame:
    """``(row, grams)``: for each text, its minimisers that occur again anywhere.

    A task that sees a minimiser twice knows at once that it recurs, and sends
    one note of it for all its texts.  However common a minimiser is, its
    bucket gets at most one entry from each task's share."""
    buckets = task_count(docs.sparkSession)
    schema = pa.schema([("bucket", pa.int32()), ("hashes", pa.binary()), ("rows", pa.binary())])

    def flush(hashes: np.ndarray, rows: np.ndarray, turn: int) -> pa.RecordBatch:
        order = np.argsort(hashes)
        hashes, rows = hashes[order], rows[order]
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        known = again | np.append(again[1:], False)[: len(again)]
        send = ~again
        homes = (hashes % np.uint64(buckets)).astype(np.int32)[send]
        order = np.argsort(homes, kind="stable")
        packed, noted = hashes[send][order], np.where(known, -1, rows)[send][order]
        cut = np.searchsorted(homes[order], np.arange(buckets + 1))
        out = [(b, packed[i:j].tobytes(), noted[i:j].tobytes()) for b, (i, j) in enumerate(zip(cut, cut[1:])) if i < j]
        out.append((buckets + turn % buckets, hashes[known].tobytes(), rows[known].tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), schema.types)], schema=schema)

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, rows, held, turn = [], [], 0, 0
        for batch in (s for b in batches for s in slices(b, "text")):
            values, first, _ = units.split(batch.column("text"))
            texts, found, *_ = minimisers(values, first, units)
            hashes.append(found)
            rows.append(batch.column("row").to_numpy()[texts])
            held, turn = held + len(found), turn + int(batch.column("row")[0].as_py()) % 1009 + 1
            if held >= MOST_GRAMS:
                yield flush(np.concatenate(hashes), np.concatenate(rows), turn)
                hashes, rows, held = [], [], 0
        if held:
            yield flush(np.concatenate(hashes), np.concatenate(rows), turn)

    def count(group: pa.Table) -> pa.Table:
        hashes, rows = (np.frombuffer(b"".join(group.column(c).to_pylist()), t) for c, t in (("hashes", "<u8"), ("rows", "<i8")))
        if group.column("bucket")[0].as_py() < buckets:
            order = np.argsort(hashes)
            hashes, rows = hashes[order], rows[order]
            same = hashes[1:] == hashes[:-1]
            use = (np.append(same, False) | np.append(False, same))[: len(rows)] & (rows >= 0)
            hashes, rows = hashes[use], rows[use]
        return pa.table({"row": rows, "gram": hashes.view(np.int64)})

    found = docs.select("row", "text").mapInArrow(note, "bucket int, hashes binary, rows binary").groupBy(
        "bucket").applyInArrow(count, "row long, gram long")
    return found.groupBy("row").agg(F.collect_set("gram").alias("grams"))


#: Text ranges of one bucket: the packed texts, compressed together, and their
#: sizes; where in each the minimiser begins; the row and units that each was found at.
RANGES = "bucket int, texts binary, sizes array<int>, anchors array<int>, rows array<long>, begins array<int>, ends array<int>"


def squeezed(texts: list[bytes]) -> tuple[bytes, list[int]]:
    """Texts as one compressed string, and their sizes."""
    return pa.compress(b"".join(texts), codec="zstd", asbytes=True), [len(t) for t in texts]


def unsqueezed(data: bytes, sizes: list[int]) -> list[bytes]:
    whole = pa.decompress(data, sum(sizes), codec="zstd", asbytes=True) if sum(sizes) else b""
    ends = np.cumsum(sizes).tolist()
    return [whole[end - size: end] for end, size in zip(ends, sizes, strict=True)]


def repeated_spans(docs: DataFrame, units: Units, pack: Callable, compare: Callable) -> DataFrame:
    """``(row, spans)``: ranges of units of each text that repeated windows cover.

    Ranges of text around recurring minimisers travel to their minimiser's
    bucket, packed by ``pack``; there ``compare`` finds what is repeated.
    Equal ranges that a task meets twice are settled on the spot, and one
    copy stands for them in the bucket with row -1.  Texts are joined with all
    columns of ``docs``: a caller that joins the result to ``docs`` again
    reads the same shuffle, if ``docs`` is filtered to known rows as here."""
    buckets = task_count(docs.sparkSession)
    schema = pa.schema([("bucket", pa.int32()), ("texts", pa.binary()), ("sizes", pa.list_(pa.int32())), ("anchors", pa.list_(pa.int32())),
                        ("rows", pa.list_(pa.int64())), ("begins", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])

    def flush(held: dict[tuple[int, bytes, int], list[tuple[int, int, int]]]) -> pa.RecordBatch:
        homes: dict[int, list] = {}
        settled = []
        for (home, text, anchor), places in held.items():
            row, begin, end = places[0] if len(places) == 1 else (-1, 0, 0)
            homes.setdefault(home, []).append((text, anchor, row, begin, end))
            if row < 0:
                settled += [(b"", 0, *p) for p in places]
        if settled:
            homes[buckets + len(held) % buckets] = settled
        rows = []
        for b, ranges in homes.items():
            texts, *others = pack(ranges) if b < buckets else zip(*ranges)
            rows.append((b, *squeezed(texts), *map(list, others)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in (s for b in batches for s in slices(b, "text")):
            values, first, text_of = units.split(batch.column("text"))
            texts, hashes, at, begin, end = minimisers(values, first, units)
            grams = batch.column("grams")
            owner = np.repeat(np.arange(len(grams), dtype=np.uint64), np.diff(grams.offsets.to_numpy()))
            wanted = mix(grams.flatten().to_numpy().view(np.uint64)) + owner
            rows = batch.column("row").to_numpy()
            use = np.flatnonzero(np.isin(mix(hashes) + texts.astype(np.uint64), wanted))
            for t, h, a, i, j in zip(*(x[use].tolist() for x in (texts, hashes, at, begin, end)), strict=True):
                before, after = text_of(i, a), text_of(a, j)
                begins = i - int(first[t])
                held.setdefault((h % buckets, before + after, len(before)), []).append((int(rows[t]), begins, begins + j - i))
                size += len(before) + len(after)
            if size >= MOST_BYTES:
                yield flush(held)
                held, size = {}, 0
        if held:
            yield flush(held)

    def find(group: pa.Table) -> pa.Table:
        if group.column("bucket")[0].as_py() >= buckets:
            spans = [group.column(c).combine_chunks().flatten() for c in ("rows", "begins", "ends")]
        else:
            runs = zip(*(group.column(c).to_pylist() for c in schema.names[1:]))
            found = compare([(unsqueezed(texts, sizes), *others) for texts, sizes, *others in runs])
            spans = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(spans, (pa.int64(), pa.int32(), pa.int32()))], names=["row", "begin", "end"])

    around = docs.join(recurring(docs, units), "row")
    spans = around.mapInArrow(gather, RANGES).groupBy("bucket").applyInArrow(find, "row long, begin int, end int")
    return spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted ranges with those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for s in spans or []:
        if out and s["begin"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], s["end"]))
        else:
            out.append((s["begin"], s["end"]))
    return out
