"""Removing byte passages that stand elsewhere too, by merging sorted runs of suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.passages import Units, merged, repeated_spans
from credsift.llm.rows import byte_values, flat_bytes, keyed, slices


def _bytes(texts: pa.Array):
    data, bounds = flat_bytes(texts)
    raw = data.tobytes()
    return byte_values(data), bounds, lambda i, j: raw[i:j]


def common(a: bytes, b: bytes, known: int) -> int:
    """How many leading bytes two strings share, of which ``known`` are known."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_coded(ranges: list[tuple]) -> tuple:
    """A sorted run of suffixes, each beginning at its minimiser: what it shares
    with the suffix before is left out.  The bytes before the minimiser follow
    it; ``anchors`` holds the shared length and the suffix's own, in turn."""
    suffixes = sorted((text[a:], text[:a], row, begin, end) for text, a, row, begin, end in ranges)
    texts, anchors, last = [], [], b""
    for suffix, left, *_ in suffixes:
        shared = common(last, suffix, 0)
        texts.append(suffix[shared:] + left)
        anchors += [shared, len(suffix)]
        last = suffix
    return (texts, anchors, *zip(*(s[2:] for s in suffixes)))


def read_run(texts: list[bytes], anchors: list[int], rows: list[int], begins: list[int], _: list[int]) -> Iterator[tuple]:
    """``(shared, suffix, left, row, begin)`` of a front-coded run, in order."""
    last = b""
    for i, text in enumerate(texts):
        shared, size = anchors[2 * i], anchors[2 * i + 1]
        last = last[:shared] + text[: size - shared]
        yield shared, last, text[size - shared:], rows[i], begins[i]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merges sorted runs with a loser tree that never compares a known common prefix.

    Every waiting suffix knows how much it shares with the suffix that beat
    it.  When that one has left, the suffix that shares more with it comes
    first; bytes are compared only between equals, and only beyond what both
    share.  Yields items whose first field is what they share with the item
    before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [iter(())] * (size - len(runs))
    losers: list[tuple | None] = [None] * size
    shares, owners = [0] * size, [0] * size

    def play(node: int, item: tuple | None, shared: int, run: int) -> tuple[tuple | None, int, int]:
        """The winner goes on, the loser stays at the node."""
        other, theirs = losers[node], shares[node]
        if other is None:
            return item, shared, run
        if item is None or theirs > shared:
            losers[node], shares[node], owners[node], item, shared, run = item, shared, run, other, theirs, owners[node]
        elif theirs == shared:
            both = common(item[1], other[1], shared)
            if other[1][both:both + 1] < item[1][both:both + 1]:
                losers[node], shares[node], owners[node], item, run = item, both, run, other, owners[node]
            else:
                shares[node] = both
        return item, shared, run

    def build(node: int) -> tuple[tuple | None, int, int]:
        if node >= size:
            return next(runs[node - size], None), 0, node - size
        losers[node], shares[node], owners[node] = build(2 * node)
        return play(node, *build(2 * node + 1))

    item, shared, run = build(1)
    while item is not None:
        yield shared, *item[1:]
        item = next(runs[run], None)
        shared, node = item[0] if item else 0, (run + size) >> 1
        while node:
            item, shared, run = play(node, item, shared, run)
            node >>= 1


def extents(group: list[tuple], window: int) -> Iterator[tuple[int, int, int]]:
    """What of each text is repeated around a minimiser that all of them hold.

    ``group`` is in suffix order.  Texts that share ``right`` bytes from the
    minimiser on are neighbours; sorted by what stands before it, read
    backwards, those that share most there are neighbours too.  Where both
    make a window, it is repeated.  Every length of right match is tried once,
    from the longest, so no two texts are compared twice."""
    best = [(len(g[2]), len(g[1])) if g[3] < 0 else (0, 0) for g in group]
    left = [g[2][::-1] for g in group]
    for right in sorted({g[0] for g in group[1:]}, reverse=True):
        i = 0
        while i < len(group):
            j, reached = i + 1, False
            while j < len(group) and group[j][0] >= right:
                reached |= group[j][0] == right
                j += 1
            if reached:
                order = sorted(range(i, j), key=left.__getitem__)
                for a, b in zip(order, order[1:]):
                    both = common(left[a], left[b], 0)
                    if both + right >= window:
                        best[a] = max(best[a][0], both), max(best[a][1], right)
                        best[b] = max(best[b][0], both), max(best[b][1], right)
            i = j
    for (_, _, before, row, begin), (back, ahead) in zip(group, best, strict=True):
        if row >= 0 and back + ahead >= window:
            at = begin + len(before)
            yield row, at - back, at + ahead


def _repeated(units: Units):
    def compare(groups: list[tuple]) -> Iterator[tuple[int, int, int]]:
        group: list[tuple] = []
        for item in merge_runs([read_run(*g) for g in groups]):
            if item[0] < units.gram:
                yield from extents(group, units.window) if len(group) > 1 else ()
                group = []
            group.append(item)
        yield from extents(group, units.window) if len(group) > 1 else ()

    return compare


def remove_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 200,
                          whole_characters: bool = False) -> DataFrame:
    """``(row, id, n_bytes, spans, kept)``: each text without the bytes that a
    repeated string of ``window`` bytes covers.

    A string is repeated when it also begins anywhere else, in the same text
    or another, all texts being taken as they came in, in UTF-8.  ``spans``
    are the removed ranges and ``kept`` the other bytes.  A cut may split a
    character; with ``whole_characters`` what it leaves of one goes too.  Null texts count as empty.  A repeated row repeats all of its
    strings, so both copies lose them."""
    docs, units = keyed(df, id_col, text_col).filter("row IS NOT NULL"), Units(window, _bytes)
    spans = repeated_spans(docs, units, front_coded, _repeated(units))
    ranges = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (s for b in batches for s in slices(b, "text")):
            removed = [merged(s) for s in b.column("spans").to_pylist()]
            raw = b.column("text").cast(pa.binary()).to_pylist()
            part = (lambda x: x.decode("utf-8", "ignore").encode()) if whole_characters else bytes
            kept = [b"".join(part(t[i:j]) if r else t for i, j in zip([0, *(e for _, e in r)], [*(s for s, _ in r), len(t)], strict=True))
                    for t, r in zip(raw, removed, strict=True)]
            arrays = [pa.array(map(len, raw), pa.int64()), pa.array([[{"begin": i, "end": j} for i, j in r] for r in removed], ranges),
                      pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("id"), *arrays], names=["row", "id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "row", "left").mapInArrow(
        cut, f"row long, id {docs.schema['id'].dataType.simpleString()}, n_bytes long, "
             "spans array<struct<begin: int, end: int>>, kept binary")


def byte_removals(df: DataFrame) -> DataFrame:
    """Per document, how many bytes it has and loses, in how many runs, and a digest of what is kept."""
    return remove_repeated_bytes(df).select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
