"""A word n-gram model with interpolated modified Kneser-Ney smoothing, counted on the whole corpus.

An n-gram is counted in the bucket of the word before its last one.  All
shorter grams with the same end are in that bucket too, so how many different
words precede them is counted there, without another shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import (byte_values, flat_bytes, keyed, mix, range_hashes, slices, stored, task_count, word_spans)
from credsift.llm.warc import _store
from credsift.sources.sinks import new_location

#: What stands before a text's first word and after its last.
BEGIN, END = np.uint64(0x5EED0000000001), np.uint64(0x5EED0000000002)

#: Words in the longest counted grams.  Three take far more disk.
ORDER = 2

#: N-grams that a task counts before it passes its counts on.
MOST_GRAMS = 1 << 22

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SHORT = np.uint64((1 << 40) - 1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lower-cased words, an end after each text's last,
    and where each text's tokens begin (and the last ends)."""
    data, bounds = flat_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    hashes = range_hashes(byte_values(_LOWER[data]), starts, ends)
    return np.insert(hashes, first[1:], END), first + np.arange(len(first))


def histories(words: np.ndarray, first: np.ndarray, order: int) -> list[np.ndarray]:
    """What each token follows: the token before it, then a hash of the two
    before it, and so on up to ``order`` - 1; texts begin with as many begins."""
    found, previous = [], words
    for _ in range(order - 1):
        previous = np.concatenate([[BEGIN], previous[:-1]]).astype(np.uint64)[: len(words)]
        previous[first[:-1]] = BEGIN
        found.append(pair_keys(found[-1], previous) if found else previous)
    return found


def pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for a context and the 40 bits kept of the word after it."""
    return mix(context + (word & _SHORT) * np.uint64(0x9E3779B97F4A7C15))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of their counts, and where one of each stands."""
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0], order[at]


_PACKED = ["contexts", "runs", "longer", "low", "high", "gram_counts", "words", "word_counts"]
_TYPES = dict(zip(_PACKED, ["<u8", "<u4", "<u8", "<u4", "u1", "<u4", "<u8", "<u4"], strict=True))


def count_grams(docs: DataFrame, buckets: int, order: int) -> DataFrame:
    """Counts of words and n-grams of ``text``, packed by the bucket of the word or of the one before it."""

    def flush(words: list[np.ndarray], contexts: list[np.ndarray]) -> pa.RecordBatch:
        word, history = np.concatenate(words), np.concatenate(contexts, axis=1)
        ones = np.ones(len(word), np.uint32)
        _, gram_counts, at = summed(pair_keys(history[-1], word), ones)
        at_home = np.lexsort((history[0][at], (history[0][at] & _SHORT) % np.uint64(buckets)))
        gram_counts, at = gram_counts[at_home], at[at_home]
        context, longer, followers = history[0][at], history[1:, at].T, word[at] & _SHORT
        distinct, word_counts, _ = summed(word, ones)
        homes = (distinct & _SHORT) % np.uint64(buckets)
        order = np.argsort(homes, kind="stable")
        distinct, word_counts, homes = distinct[order], word_counts[order], homes[order]
        rows, number = [], np.arange(buckets + 1, dtype=np.uint64)
        pairs_at, words_at = np.searchsorted((context & _SHORT) % np.uint64(buckets), number), np.searchsorted(homes, number)
        for b in range(buckets):
            p, w = slice(*pairs_at[b: b + 2]), slice(*words_at[b: b + 2])
            if p.start < p.stop or w.start < w.stop:
                begins = np.flatnonzero(np.concatenate([[True], context[p][1:] != context[p][:-1]])[: p.stop - p.start])
                arrays = (context[p][begins], np.diff(np.append(begins, p.stop - p.start)), longer[p], followers[p],
                          followers[p] >> np.uint64(32), gram_counts[p], distinct[w], word_counts[w])
                rows.append({"bucket": b} | {n: (a & np.uint64(0xFFFFFFFF) if n == "low" else a).astype(_TYPES[n]).tobytes()
                                             for n, a in zip(_PACKED, arrays, strict=True)})
        return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), *((n, pa.binary()) for n in _PACKED)]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, contexts, held = [], [], 0
        for batch in (s for b in batches for s in slices(b, "text")):
            word, first = tokens(batch.column("text"))
            words.append(word)
            contexts.append(np.array(histories(word, first, order)))
            held += len(word)
            if held >= MOST_GRAMS:
                yield flush(words, contexts)
                words, contexts, held = [], [], 0
        if held:
            yield flush(words, contexts)

    return docs.select("text").mapInArrow(count, "bucket int, " + ", ".join(f"{n} binary" for n in _PACKED))


def _write(folder: str, **arrays: np.ndarray) -> str:
    """Arrays one after another in a new file; returns its name and what it holds."""
    store, base = _store(folder)
    store.create_dir(base, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{base}/{name}") as out:
        for a in arrays.values():
            out.write(np.ascontiguousarray(a).tobytes())
    return " ".join([name, *(f"{k}:{a.dtype.str}:{len(a)}" for k, a in arrays.items())])


def _mapped(folder: str, spec: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped where the shared folder is mounted and read elsewhere."""
    store, base = _store(folder)
    name, *parts = spec.split(" ")
    parts = [p.split(":") for p in parts]
    total = sum(np.dtype(kind).itemsize * int(n) for _, kind, n in parts)
    if not total:
        return {k: np.zeros(0, kind) for k, kind, _ in parts}
    if store.type_name == "local":
        data = np.memmap(f"{base}/{name}", np.uint8, "r")
    else:
        with store.open_input_file(f"{base}/{name}") as f:
            data = np.frombuffer(f.read_buffer(), np.uint8)
    found, at = {}, 0
    for k, kind, n in parts:
        size = np.dtype(kind).itemsize * int(n)
        found[k] = data[at: at + size].view(kind)
        at += size
    return found


def _wide_enough(counts: np.ndarray) -> type:
    """Four bytes for each count, or eight where the largest needs them."""
    return np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64


def _of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in range(1, 5)]


def merge_grams(packed: DataFrame, folder: str, order: int) -> DataFrame:
    """Adds up each bucket and writes its sorted arrays, numbered by the length of the history.

    The longest grams have their counts in the text, shorter ones the number
    of different words before them.  Returns ``(bucket, file, n_tokens,
    n_words, grams_of)`` and, for single words, the distinct words that each
    one follows in the bucket as ``(word, counts)`` packed by the word's own
    bucket in ``parts``."""
    buckets = task_count(packed.sparkSession)

    def merge(group: pa.Table) -> pa.Table:
        col = {n: np.frombuffer(b"".join(group.column(n).to_pylist()), t) for n, t in _TYPES.items()}
        history = np.column_stack([np.repeat(col["contexts"], col["runs"]), col["longer"].reshape(len(col["low"]), order - 2)])
        follower = col["low"].astype(np.uint64) | col["high"].astype(np.uint64) << np.uint64(32)
        words, word_counts, _ = summed(col["words"], col["word_counts"].astype(np.int64))
        arrays, grams_of, counts = {"words": words, "word_counts": word_counts}, [], col["gram_counts"].astype(np.int64)
        for n in range(order - 1, 0, -1):
            keys, counts, at = summed(pair_keys(history[:, n - 1], follower), counts)
            history, follower = history[at], follower[at]
            contexts, place = np.unique(history[:, n - 1], return_inverse=True)
            tally = lambda use: np.bincount(place[use], minlength=len(contexts)).astype(np.uint32)
            arrays |= {f"grams{n}": keys, f"counts{n}": counts.astype(_wide_enough(counts)), f"contexts{n}": contexts,
                       f"totals{n}": np.bincount(place, counts, len(contexts)), f"ones{n}": tally(counts == 1),
                       f"twos{n}": tally(counts == 2), f"more{n}": tally(counts > 2)}
            grams_of += _of_counts(counts)
            counts = np.ones(len(counts), np.int64)
        spec = _write(folder, **arrays)
        seen, times, _ = summed(follower, np.ones(len(follower), np.uint32))
        homes = seen % np.uint64(buckets)
        at_home = np.argsort(homes, kind="stable")
        cut = np.searchsorted(homes[at_home], np.arange(buckets + 1, dtype=np.uint64))
        parts = [{"home": b, "seen": seen[at_home[i:j]].tobytes(), "times": times[at_home[i:j]].astype("<u4").tobytes()}
                 for b, (i, j) in enumerate(zip(cut, cut[1:])) if i < j]
        part = pa.list_(pa.struct([("home", pa.int32()), ("seen", pa.binary()), ("times", pa.binary())]))
        return pa.table({"bucket": group.column("bucket")[:1], "file": [spec], "n_tokens": [int(word_counts.sum())],
                         "n_words": [len(words)], "grams_of": [grams_of], "parts": pa.array([parts], part)})

    return packed.groupBy("bucket").applyInArrow(
        merge, "bucket int, file string, n_tokens long, n_words long, grams_of array<long>, "
               "parts array<struct<home: int, seen: binary, times: binary>>")


def merge_continuations(merged: DataFrame, folder: str) -> DataFrame:
    """How many distinct words each word follows: ``(bucket, file, total, words_of)``."""

    def merge(group: pa.Table) -> pa.Table:
        seen, times = (np.frombuffer(b"".join(group.column(n).to_pylist()), t) for n, t in (("seen", "<u8"), ("times", "<u4")))
        seen, times, _ = summed(seen, times.astype(np.int64))
        return pa.table({"bucket": group.column("home")[:1], "file": [_write(folder, seen=seen, times=times.astype(np.uint32))],
                         "total": [int(times.sum())], "words_of": [_of_counts(times)]})

    return merged.select(F.inline("parts")).groupBy("home").applyInArrow(
        merge, "bucket int, file string, total long, words_of array<long>")


def discounts(of: np.ndarray) -> np.ndarray:
    """What is taken from counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1.0, float(x)) for x in of)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


class NgramModel:
    """Looks up the model's arrays; only names, totals and discounts are sent to workers."""

    def __init__(self, folder: str, merged: list, continued: list, buckets: int, order: int):
        self.folder, self.buckets, self.order = folder, buckets, order
        self.files = {r.bucket: r.file for r in merged}
        self.continued = {r.bucket: r.file for r in continued}
        self.n_tokens, self.n_words = sum(r.n_tokens for r in merged), sum(r.n_words for r in merged)
        self.followed = max(1, sum(r.total for r in continued))
        add = lambda rows, n: np.sum([list(r) for r in rows] or [[0] * 4 * n], axis=0)
        # The longest grams were counted first.
        self.taken = [discounts(of) for of in add([r.grams_of for r in merged], order - 1).reshape(-1, 4)][::-1]
        words_of = add([r.words_of for r in continued], 1)
        self.word_taken = discounts(words_of)
        known = sum(len_of(r.file, "seen") for r in continued)
        self.left = float(self.word_taken[1:] @ [words_of[0], words_of[1], known - words_of[0] - words_of[1]]) / self.followed if known else 1.0

    def open(self) -> None:
        self.arrays = {b: _mapped(self.folder, f) for b, f in self.files.items()}
        self.seen = {b: _mapped(self.folder, f) for b, f in self.continued.items()}

    def _look_up(self, arrays: dict, homes: np.ndarray, keys: np.ndarray, name: str, values: list[str]) -> list[np.ndarray]:
        found = [np.zeros(len(keys)) for _ in values]
        order = np.argsort(homes, kind="stable")
        cut = np.searchsorted(homes[order], np.arange(self.buckets + 1))
        for b in np.flatnonzero(np.diff(cut)).tolist():
            if b in arrays and len(sorted_keys := arrays[b][name]):
                rows = order[cut[b]: cut[b + 1]]
                at = np.minimum(np.searchsorted(sorted_keys, keys[rows]), len(sorted_keys) - 1)
                hit = sorted_keys[at] == keys[rows]
                for out, value in zip(found, values, strict=True):
                    out[rows[hit]] = arrays[b][value][at[hit]]
        return found

    def score(self, words: np.ndarray, history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in the training text and its probability after its ``histories``."""
        distinct, back = np.unique(words, return_inverse=True)
        homes = ((distinct & _SHORT) % np.uint64(self.buckets)).astype(np.int32)
        counts, = self._look_up(self.arrays, homes, distinct, "words", ["word_counts"])
        times, = self._look_up(self.seen, homes, distinct & _SHORT, "seen", ["times"])
        lower = (times - self.word_taken[np.minimum(times, 3).astype(int)]) / self.followed + self.left / (self.n_words + 1)
        chances, homes = lower[back], ((history[0] & _SHORT) % np.uint64(self.buckets)).astype(np.int32)
        for n, (contexts, taken) in enumerate(zip(history, self.taken, strict=True), 1):
            before, at, place = np.unique(contexts, return_index=True, return_inverse=True)
            total, *kinds = self._look_up(self.arrays, homes[at], before, f"contexts{n}", [f"{k}{n}" for k in ("totals", "ones", "twos", "more")])
            some = np.maximum(total, 1)
            backoff = np.where(total > 0, (taken[1:] @ np.array(kinds)) / some, 1.0)
            times, = self._look_up(self.arrays, homes, pair_keys(contexts, words), f"grams{n}", [f"counts{n}"])
            chances = (times - taken[np.minimum(times, 3).astype(int)]) / some[place] + backoff[place] * chances
        return counts[back], chances


def len_of(spec: str, name: str) -> int:
    return next(int(p.split(":")[2]) for p in spec.split(" ")[1:] if p.startswith(f"{name}:"))


def train(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Counts all of ``text`` and leaves the model under the shared work folder."""
    if order < 2:
        raise ValueError("order must be at least 2")
    folder, buckets = new_location(docs.sparkSession, "ngrams"), task_count(docs.sparkSession)
    merged = stored(merge_grams(count_grams(docs, buckets, order), folder, order), "grams")
    continued = stored(merge_continuations(merged, folder), "continuations")
    return NgramModel(folder, merged.drop("parts").collect(), continued.collect(), buckets, order)


def score_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out: int = 2,
                order: int = ORDER) -> DataFrame:
    """Every text's log10 probability, beside that of a smoothed word count.

    A word's probability depends on the ``order`` - 1 words before it.

    Learns from the rows whose id's CRC-32 has another remainder by ``folds``
    than ``held_out`` and scores all.  ``perplexity`` is per token, an end
    after the last word being one.  Null texts count as empty: an end alone.
    A null id has the CRC-32 of the empty text; repeated rows count each
    time."""
    remainder = F.crc32(F.coalesce(F.col("id").cast("string"), F.lit("")).cast("binary")) % folds
    docs = keyed(df, id_col, text_col).withColumn("held_out", remainder == held_out)
    model = train(docs.filter(~F.col("held_out")), order)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model.open()
        for batch in (s for b in batches for s in slices(b, "text")):
            words, first = tokens(batch.column("text"))
            counts, chances = model.score(words, histories(words, first, order))
            each = lambda x: np.add.reduceat(x, first[:-1])
            base = np.log10((counts + 1) / (model.n_tokens + model.n_words + 1))
            n, total = np.diff(first), each(np.log10(chances))
            values = [n, each((counts > 0).astype(np.int64)), np.full(len(n), model.n_tokens), each(base), total, 10 ** (-total / n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), *map(pa.array, values)],
                names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"])

    return docs.select("id", "held_out", "text").mapInArrow(
        score, f"doc_id {docs.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
               "train_tokens long, base_score double, score double, perplexity double")
