"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a learned codebook."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import removed
from credsift.sources.sinks import new_location, write_table


def nearest(x: np.ndarray, book: np.ndarray, entries: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> None:
    """Replaces codes and squared distances in place where one of ``entries`` is
    nearer, or as near and of a lower index."""
    for entry in entries:
        error = np.square(x - book[entry]).sum(axis=1)
        better = (error < errors) | ((error == errors) & (entry < codes))
        codes[better], errors[better] = entry, error[better]


def assign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each row of ``x``, and its squared distance.

    A row whose entry has not moved keeps its distance, and no other entry that
    has stayed can have become nearer: it is compared with the moved entries
    only.  Rows whose own entry has moved are compared with all."""
    codes, errors = codes.copy(), errors.copy()
    lost = moved[codes]
    for rows, entries in ((np.flatnonzero(~lost), np.flatnonzero(moved)), (np.flatnonzero(lost), np.arange(len(book)))):
        some_codes, some_errors = codes[rows], errors[rows]
        if entries.size == len(book):
            some_codes[:], some_errors[:] = len(book), np.iinfo(np.int64).max
        nearest(x[rows], book, entries, some_codes, some_errors)
        codes[rows], errors[rows] = some_codes, some_errors
    return codes, errors


def totals(x: np.ndarray, codes: np.ndarray, entries: int) -> np.ndarray:
    """Per entry, the sum of its rows of ``x`` and, last, their number."""
    out = np.zeros((entries, x.shape[1] + 1), np.int64)
    order = np.argsort(codes, kind="stable")
    used, at = np.unique(codes[order], return_index=True)
    if len(used):
        out[used, :-1] = np.add.reduceat(x[order], at, axis=0)
        out[used, -1] = np.diff(np.append(at, len(codes)))
    return out


def whole_numbers(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, as vector x part x component.

    Short vectors are filled up with zeros.  Components are held within a
    range in which the squared distance of two vectors fits in 64 bits."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    most = 2.0 ** (30 - (parts * width).bit_length() // 2)
    out = np.zeros((len(vectors), parts * width), np.int64)
    rows = np.repeat(np.arange(len(vectors)), sizes)
    out[rows, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.clip(flat, -most, most)
    return out.reshape(len(vectors), parts, width)


def vector_codes(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """``(id, label, code, error)`` for each vector, and the codebooks (part x entry x component).

    Vectors are made whole numbers, ``floor(scale * x)``, and cut into ``parts``
    equal parts.  The codebook of a part starts as that part of the vectors with
    the smallest ids (null last).  In each round every part goes to its nearest
    entry, the lower of equally near ones, and every entry that is used becomes
    the mean of its parts, rounded down.  ``code`` has two hexadecimal digits per
    part, ``error`` is the squared distance between a vector and its entries.

    Null vectors and those with null, infinite or undefined components are left
    out; shorter vectors than the longest are filled up with zeros.  Fewer
    vectors than ``entries`` make smaller codebooks, and an empty table gives an
    empty result.

    Vectors are never shuffled.  They stay in blocks beside their codes and exact
    distances, each block also carries its sums per entry, and only the sums of
    blocks are added up between rounds.  A round writes a new table of blocks
    and removes that of the round before."""
    spark = df.sparkSession
    vector = F.col(vector_col)
    sound = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector")).filter(
        vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    width = max(1, -(-(sound.agg(F.max(F.size("vector"))).first()[0] or 0) // parts))
    first = sound.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    books = whole_numbers(first, parts, width, scale).transpose(1, 0, 2)
    entries = books.shape[1]
    kinds = {c: sound.schema[c].dataType.simpleString() for c in ("id", "label")}
    blocks_schema = (f"ids array<{kinds['id']}>, labels array<{kinds['label']}>, numbers binary, "
                     "codes binary, errors binary, totals array<long>")

    def coded(x: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [assign(x[:, p], books[p], moved[p], codes[:, p], errors[:, p]) for p in range(parts)]
        return np.stack([c for c, _ in found], axis=1), np.stack([e for _, e in found], axis=1)

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Blocks of new vectors, all of whose entries count as moved."""
        for batch in batches:
            x = whole_numbers(batch.column("vector"), parts, width, scale)
            yield batch.column("id"), batch.column("label"), x, np.zeros((len(x), parts), np.uint8), np.zeros((len(x), parts), np.int64)

    def reopened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels = (batch.column(c)[i].values for c in ("ids", "labels"))
                numbers, codes, errors = (batch.column(c)[i].as_buffer() for c in ("numbers", "codes", "errors"))
                kind = np.dtype(f"i{numbers.size // (len(ids) * parts * width)}")
                yield (ids, labels, np.frombuffer(numbers, kind).astype(np.int64).reshape(-1, parts, width),
                       np.frombuffer(codes, np.uint8).reshape(-1, parts), np.frombuffer(errors, np.int64).reshape(-1, parts))

    def one(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), values)

    def round_of(books: np.ndarray, moved: np.ndarray, blocks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, labels, x, codes, errors in blocks(batches):
                codes, errors = coded(x, books, moved, codes, errors)
                sums = np.stack([totals(x[:, p], codes[:, p], entries) for p in range(parts)])
                kind = np.min_scalar_type(-int(np.abs(x).max(initial=1)) - 1)
                yield pa.RecordBatch.from_arrays(
                    [one(ids), one(labels), pa.array([x.astype(kind).tobytes()], pa.binary()), pa.array([codes.tobytes()], pa.binary()),
                     pa.array([errors.tobytes()], pa.binary()), one(pa.array(sums.ravel()))],
                    names=["ids", "labels", "numbers", "codes", "errors", "totals"])
        return run

    def last_of(books: np.ndarray, moved: np.ndarray, blocks):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, labels, x, codes, errors in blocks(batches):
                codes, errors = coded(x, books, moved, codes, errors)
                digits = codes.tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array([digits[i: i + 2 * parts] for i in range(0, len(digits), 2 * parts)], pa.string()),
                     pa.array(errors.sum(axis=1))], names=["id", "label", "code", "error"])
        return run

    source, blocks, path, moved = sound, opened, None, np.ones(books.shape[:2], bool)
    for _ in range(rounds if entries else 0):
        written = write_table(source.mapInArrow(round_of(books, moved, blocks), blocks_schema), new_location(spark, "vector-blocks"))
        if path:
            removed(spark, path)
        source, blocks, path = spark.read.parquet(written), reopened, written
        sums = np.zeros(parts * entries * (width + 1), object)
        for at, total in source.select(F.posexplode("totals").alias("at", "total")).groupBy("at").agg(
                F.sum(F.col("total").cast("decimal(38,0)"))).collect():
            sums[at] = int(total)
        sums = sums.reshape(parts, entries, width + 1)
        means = np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), books).astype(np.int64)
        moved, books = (means != books).any(axis=2), means
    result = write_table(source.mapInArrow(
        last_of(books, moved, blocks), f"id {kinds['id']}, label {kinds['label']}, code string, error long"), new_location(spark, "vector-codes"))
    if path:
        removed(spark, path)
    return spark.read.parquet(result), books


def coded_vectors(df: DataFrame) -> DataFrame:
    """Per vector its code and error, the error of all vectors with its label
    (null labels are one; null where it exceeds 64 bits) and a digest of the codebooks."""
    codes, books = vector_codes(df)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = codes.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
