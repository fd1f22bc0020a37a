"""Byte-pair encoding and decoding of whole documents, very long ones in parallel."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credsift.llm.rows import keyed, slices

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts of more characters are encoded in halves, and those in halves, down to this size.
LEAF_CHARS = 1 << 15


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """A byte-level BPE vocabulary: encode, decode, cut long texts and join their ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        alphabet = _byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special tokens written in it become their own ids."""
        return self._bpe.encode_to_numpy(text, allowed_special="all") if text else np.zeros(0, np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self._bpe.decode_bytes(ids.tolist()).decode("utf-8", errors="replace")

    def cut(self, text: str, leaf: int) -> list[tuple[str, bool]]:
        """The text in halves of halves of at most ``leaf`` characters, each
        with whether it goes on inside an unsplit run of the piece before."""
        parts, todo = [], [(text, False)]
        while todo:
            piece, glued = todo.pop()
            if len(piece) <= leaf:
                parts.append((piece, glued))
                continue
            at = self._split_near(piece, len(piece) // 2, max(1, leaf // 4))
            todo.append((piece[at or len(piece) // 2:], at is None))
            todo.append((piece[: at or len(piece) // 2], glued))
        return parts

    def _split_near(self, text: str, middle: int, reach: int) -> int | None:
        """A place near the middle where tokens always end: white space after a word,
        or a digit beside a character of another kind."""
        for i in range(middle, min(len(text), middle + reach)):
            a, b = text[i - 1], text[i]
            if a.isascii() and b.isascii() and a.isprintable() and a != " " and (
                    b in " \n" or b.isprintable() and a.isdigit() != b.isdigit()):
                return i
        return None

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of two neighbouring pieces of one unsplit run as ids of the whole.

        Encodes a window around the join anew, twice as wide each time, until
        its first and last ids are those that stand there already.  Every
        neighbouring pair of ids is then one that the merges leave alone, so
        the whole equals an encoding in one piece."""
        width = 8
        while len(left) and len(right):
            a, b = max(0, len(left) - width), min(len(right), width)
            old = np.concatenate([left[a:], right[:b]])
            window = self._bpe.decode_bytes(old.tolist())
            follows = self._bpe.decode_single_token_bytes(int(right[b])) if b < len(right) else b"x"
            if not (window[0] & 0xC0 == 0x80 and a or follows[0] & 0xC0 == 0x80):  # whole characters only
                new = self.encode(window.decode("utf-8"))
                if (a == 0 or new[0] == old[0]) and (b == len(right) or new[-1] == old[-1]):
                    return np.concatenate([left[:a], new, right[b:]])
            width *= 2
        return np.concatenate([left, right])

    def join_all(self, parts: list[np.ndarray], glued: list[bool]) -> np.ndarray:
        """Joins neighbours pair by pair, as a tree."""
        while len(parts) > 1:
            pairs = range(0, len(parts) - 1, 2)
            joined = [self.join(parts[i], parts[i + 1]) if glued[i + 1] else np.concatenate(parts[i: i + 2]) for i in pairs]
            parts, glued = joined + parts[len(pairs) * 2:], glued[::2]
        return parts[0]


@lru_cache(maxsize=2)
def vocabulary(path: str) -> ByteBpe:
    return ByteBpe(path)


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.astype("<u4", copy=False).tobytes() for a in arrays], pa.binary())


def encode_texts(df: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """``(row, id, ids)``: every text as little-endian 32-bit token ids.

    ``vocabulary_file`` is a byte-level BPE vocabulary in JSON that every
    worker can read.  Texts up to ``leaf_chars`` characters are encoded where
    they are read.  Longer ones are cut in halves of halves, which are spread
    over the cluster, encoded and joined again as a tree.  Null and empty
    texts have no ids.  Every input row gives one result, repeated rows and
    null ids included; other columns are ignored."""
    docs = keyed(df, id_col, text_col)

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_file)
        for b in (s for b in batches for s in slices(b, "text")):
            ids = _binary([bpe.encode(t) for t in b.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([b.column("row"), b.column("id"), ids], names=["row", "id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_file)
        for b in batches:
            for row, key, text in zip(*(b.column(c).to_pylist() for c in ("row", "id", "text")), strict=True):
                parts = bpe.cut(text, leaf_chars)
                yield pa.RecordBatch.from_pylist(
                    [{"row": row, "id": key, "part": i, "glued": g, "text": t} for i, (t, g) in enumerate(parts)],
                    pa.schema([("row", pa.int64()), ("id", b.schema.field("id").type), ("part", pa.int32()),
                               ("glued", pa.bool_()), ("text", pa.string())]))

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_file)
        for b in (s for b in batches for s in slices(b, "text")):
            ids = _binary([bpe.encode(t) for t in b.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in ("row", "id", "part", "glued")), ids],
                                             names=["row", "id", "part", "glued", "ids"])

    def join(group: pa.Table) -> pa.Table:
        group = group.sort_by("part")
        parts = [np.frombuffer(x, "<u4") for x in group.column("ids").to_pylist()]
        ids = vocabulary(vocabulary_file).join_all(parts, group.column("glued").to_pylist())
        return pa.table({"row": group.column("row")[:1], "id": group.column("id")[:1], "ids": _binary([ids])})

    kind = docs.schema["id"].dataType.simpleString()
    whole, part = f"row long, id {kind}, ids binary", f"row long, id {kind}, part int, glued boolean"
    long = F.char_length("text") > leaf_chars
    pieces = docs.filter(long).mapInArrow(cut, f"{part}, text string").repartition("row", "part")
    joined = pieces.mapInArrow(leaves, f"{part}, ids binary").groupBy("row").applyInArrow(join, whole)
    return docs.filter(~long).mapInArrow(short, whole).unionByName(joined)


def decode_ids(df: DataFrame, vocabulary_file: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Adds the text of a column of little-endian 32-bit token ids.

    Special tokens are written out; bytes that are no UTF-8 become U+FFFD;
    null ids give the empty text."""
    names = [*df.columns, out]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(vocabulary_file)
        for b in (s for b in batches for s in slices(b, ids_col)):
            texts = [bpe.decode(np.frombuffer(x or b"", "<u4")) for x in b.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(texts, pa.string())], names=names)

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(out, T.StringType())]))


def token_digests(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document, how many tokens it has, and digests of its ids and of their decoded text."""
    decoded = decode_ids(encode_texts(df, vocabulary_file), vocabulary_file)
    return decoded.select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
