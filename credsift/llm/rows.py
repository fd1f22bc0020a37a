"""What the corpus operators share: row keys and words as flat arrays."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.sources.sinks import materialize

#: The characters that separate words: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = bytes([9, 10, 11, 12, 13, 32])

#: Bytes of text worked on at once; temporary arrays take some fifty times as much.
SLICE_BYTES = 1 << 19


def numbered(df: DataFrame, id_col: str, name: str) -> DataFrame:
    """Adds a unique whole-number key ``name`` to every row.

    Unique integer ids are the keys themselves.  Where ids are null, repeated
    or not integers, each row still counts as a document of its own: the rows
    are numbered and stored once, so that a lost executor cannot number them
    anew."""
    if isinstance(df.schema[id_col].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        ids = df.select(F.col(id_col).alias("id")).groupBy("id").count()
        if ids.filter("id IS NULL OR count > 1").isEmpty():
            return df.withColumn(name, F.col(id_col).cast("long"))
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered")


def keyed(df: DataFrame, id_col: str, text_col: str, *others: str) -> DataFrame:
    """``(row, id, text, ...)``: numbered rows, null text as the empty text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return numbered(df.select(F.col(id_col).alias("id"), text.alias("text"), *others), "id", "row")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back."""
    return materialize(df, df.sparkSession, name)


def removed(spark: SparkSession, path: str) -> None:
    """Deletes a table that this run has written and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle is dealt to; groups of keys are sized by it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def give_back() -> None:
    """Returns memory that was freed to the machine: a worker stays idle between
    tasks, and others need the room (a C library without ``malloc_trim`` sees to it itself)."""
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of at most ``most`` text bytes (or one row)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
    give_back()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, and where each begins and the last ends."""
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset: wide.offset + len(wide) + 1]
    if data is None or not len(wide):
        return np.zeros(0, np.uint8), np.zeros(len(wide) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]], bounds - bounds[0]


_IS_SPACE = np.isin(np.arange(256), list(SPACES))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word begins and ends, and each text's first word (and the total)."""
    space = _IS_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    starts = np.flatnonzero(~space & (first | np.concatenate([[True], space[:-1]])))
    last = np.concatenate([first[1:], [True]])[: len(data)]
    ends = np.flatnonzero(~space & (last | np.concatenate([space[1:], [True]])[: len(data)])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= 2 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each range [start, end).

    A polynomial modulo 2**64 over mixed values: with running sums the cost
    does not depend on the ranges' lengths, and equal ranges have equal
    hashes wherever they stand."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, n), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, n + 1)[starts] + (ends - starts).astype(np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]
