"""Removing passages of words that stand anywhere else in the corpus too."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.passages import Units, merged, repeated_spans
from credsift.llm.rows import byte_values, flat_bytes, keyed, range_hashes, word_spans


def _words(texts: pa.Array):
    data, bounds = flat_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    raw = data.tobytes()

    def text_of(i: int, j: int) -> bytes:
        return b"".join(w + b" " for w in raw[starts[i]: ends[j - 1]].split()) if j > i else b""

    return range_hashes(byte_values(data), starts, ends), first, text_of


def _pack(ranges: list[tuple]) -> tuple:
    return tuple(zip(*ranges))


def _ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Equal pairs get equal numbers, by sorting."""
    return np.unique(left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64), return_inverse=True)[1]


def window_ranks(units: np.ndarray, window: int) -> np.ndarray:
    """A number for each window that equal windows share: units are numbered in
    pairs, pairs of pairs and so on, and two overlapping runs make the window."""
    ranks, width = units, 1
    while width * 2 <= window:
        ranks, width = _ranks(ranks[:-width], ranks[width:]), width * 2
    return _ranks(ranks[: len(ranks) - (window - width)], ranks[window - width:]) if width < window else ranks


def _repeated(window: int):
    def compare(groups: list[tuple]) -> Iterator[tuple[int, int, int]]:
        """Counts the bucket's windows, word for word."""
        texts, _, rows, begins, _ = ([x for g in groups for x in g[i]] for i in range(5))
        numbers: dict[bytes, int] = {}
        split = [t.split(b" ")[:-1] for t in texts]
        words = np.array([numbers.setdefault(w, len(numbers)) for ws in split for w in ws], np.int64)
        first = np.concatenate([[0], np.cumsum([len(ws) for ws in split])])
        ranks = window_ranks(words, window)
        inside = np.concatenate([np.arange(a, b - window + 1) for a, b in zip(first, first[1:])])
        owner = np.repeat(np.arange(len(texts)), np.diff(first) - window + 1)
        rows = np.array(rows)
        counts = np.bincount(ranks[inside], np.where(rows[owner] < 0, 2, 1), len(ranks) + 1)
        again = np.flatnonzero((counts[ranks[inside]] > 1) & (rows[owner] >= 0))
        cuts = np.flatnonzero((np.diff(inside[again]) != 1) | (np.diff(owner[again]) != 0)) + 1
        for run in np.split(again, cuts) if len(again) else []:
            t = owner[run[0]]
            begin = begins[t] + int(inside[run[0]] - first[t])
            yield int(rows[t]), begin, begin + len(run) - 1 + window

    return compare


def remove_repeated_words(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """``(row, id, n_words, n_removed, kept)``: each text without the words
    that a repeated run of ``window`` words covers.

    Words are what white space separates, compared unchanged; ``kept`` joins
    the rest by one space.  A run is repeated when it also begins anywhere
    else, in the same text or another, all texts being taken as they came in.
    Consecutive runs with one minimiser travel as one string to its bucket.
    Null texts have no words.  A repeated row repeats all of its runs, so both
    copies lose them."""
    docs = keyed(df, id_col, text_col).filter("row IS NOT NULL")
    spans = repeated_spans(docs, Units(window, _words), _pack, _repeated(window))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, found in zip(b.column("text").to_pylist(), b.column("spans").to_pylist(), strict=True):
                words = text.encode().split()
                n, removed = len(words), 0
                for begin, end in reversed(merged(found)):
                    removed += end - begin
                    del words[begin:end]
                rows.append((n, removed, b" ".join(words).decode()))
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("id"), *arrays], names=["row", "id", "n_words", "n_removed", "kept"])

    return docs.join(spans, "row", "left").mapInArrow(
        cut, f"row long, id {docs.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string")


def word_removals(df: DataFrame) -> DataFrame:
    """Per document, how many words it has and loses, and a digest of what is kept."""
    return remove_repeated_words(df).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
