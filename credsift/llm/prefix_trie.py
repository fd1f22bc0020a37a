"""The trie of conversation beginnings, with totals over each node's subtree."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credsift.llm.rows import stored

#: Bytes that name a node, and the name of the one without turns.
KEY = 16
ROOT = bytes(KEY)

#: Ids in a row are joined to one text for ranges of so many.
RANGE = 1 << 16


def _beginnings(height: int):
    """Names each turn's node after everything said up to it.  Turns arrive in order,
    conversation by conversation; only the names since the last border of a band are kept."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, names, depth = False, None, [ROOT], 0
        for batch in batches:
            paths, depths = [], []
            for conversation, said in zip(batch.column("conv").to_pylist(), batch.column("said").to_pylist()):
                if not started or conversation != current:
                    started, current, names, depth = True, conversation, [ROOT], 0
                elif depth % height == 0:
                    names = names[-1:]
                names.append(hashlib.blake2b(names[-1] + said, digest_size=KEY).digest())
                depth += 1
                paths.append(b"".join(names))
                depths.append(depth)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.binary()), pa.array(depths, pa.int64()), batch.column("words"), batch.column("conv"), batch.column("ends")],
                names=["path", "depth", "words", "conv", "ends"])

    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its ids, which arrive in order, in texts of many ids."""
    key, digest = None, hashlib.sha256()
    row = lambda: pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])
    for batch in batches:
        for at, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if at == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield row()
                key, digest = at, hashlib.sha256()
            digest.update(ids.encode())
    if key is not None:
        yield row()


def _name(path: str, back: int = 1):
    return F.substring(path, -KEY * back, KEY)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per different beginning of a conversation, the empty one included.

    A node of depth d stands for the conversations that share their first d turns
    (role and text).  It has the smallest of their ids, ``conv_id``, and its
    parent's; their number; the numbers of its children and of the leaves below
    it (a leaf counts itself); ``saved_tokens``, the words that need not be
    processed again if every beginning is processed once, summed over its
    subtree; and a digest of the ids of those that end there, in order.

    Turns are put in order by ``turn_col``, null first, and equal ones in a fixed order of no meaning.
    A null role or text is an empty one.  ``conversations`` may name others in its
    first column, which have no turns.  Ids are whole numbers; turns without one
    are a conversation without an id, which counts but names nothing.  Without any
    conversation the result is empty.  Texts may be of any length and are never
    shuffled.

    Depths are cut into bands as high as there are bands.  Nodes add to each of
    their ancestors within their band; then, from the deepest band up, what has
    come together at a band's top is added to the ancestors in the band above.
    So the longest conversation of n turns takes about the root of n rounds, and
    no node is copied more often than that."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (text_col, role_col))
    said = F.sha2(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary"), 256)
    rows = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.substring(F.unhex(said), 1, KEY).alias("said"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = stored(rows, "turns")
    lengths = rows.groupBy("conv").agg(F.count("*").alias("n"))
    if conversations is not None:
        lengths = lengths.unionByName(conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv"), F.lit(0).cast("long").alias("n")))
    lengths = stored(lengths.groupBy("conv").agg(F.max("n").alias("n")), "conversations")
    n_all, first, deepest, silent = lengths.agg(F.count("*"), F.min("conv"), F.max("n"), F.count_if(F.col("n") == 0)).first()
    height = max(1, math.isqrt(deepest or 0))

    following = F.lead("words").over(Window.partitionBy("conv").orderBy("turn", "said"))
    said_so_far = stored(rows.withColumn("ends", following.isNull()).sortWithinPartitions("conv", "turn", "said").mapInArrow(
        _beginnings(height), "path binary, depth long, words long, conv long, ends boolean"), "beginnings")
    root = turns.sparkSession.createDataFrame(
        [(bytearray(ROOT), 0, 0, n_all, first, silent)] if n_all else [], "path binary, depth long, words long, n_convs long, conv_id long, n_ends long")
    nodes = stored(said_so_far.groupBy("path", "depth", "words").agg(
        F.count("*").alias("n_convs"), F.min("conv").alias("conv_id"), F.count_if("ends").alias("n_ends")).unionByName(root).select(
        _name("path").alias("key"), "*", (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")), "nodes")

    def to_ancestors(some: DataFrame, leaves: str, saved: str, child) -> DataFrame:
        """What nodes add to each of their ancestors in their band."""
        above = F.expr(f"sequence(1L, octet_length(path) div {KEY} - 1)")
        each = some.filter("depth > 0").select("path", "depth", F.col(leaves).alias("leaves"), F.col(saved).alias("saved"), F.explode(above).alias("up"))
        key = F.expr(f"substring(path, cast(octet_length(path) - {KEY} * (up + 1) + 1 as int), {KEY})")
        return each.select(key.alias("key"), (F.col("depth") - F.col("up")).alias("depth"), "leaves", "saved", child.alias("children")).groupBy(
            "key", "depth").agg(*(F.sum(c).alias(c) for c in ("leaves", "saved", "children")))

    below = [stored(to_ancestors(nodes, "leaf", "saved", (F.col("up") == 1).cast("long")), "sums-in-bands")]
    for border in range((max(deepest or 1, 1) - 1) // height * height, 0, -height):
        gathered = reduce(DataFrame.unionByName, below[:1] + below[1:][-1:]).filter(F.col("depth") == border)
        gathered = gathered.groupBy("key").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("sums"))
        tops = nodes.filter(F.col("depth") == border).select("key", "path", "depth").join(gathered, "key")
        below.append(stored(to_ancestors(tops, "leaves", "sums", F.lit(0).cast("long")), "sums-across-bands"))
    sums = reduce(DataFrame.unionByName, below).groupBy("key").agg(*(F.sum(c).alias(c) for c in ("leaves", "saved", "children")))

    ends = said_so_far.filter("ends").select(_name("path").alias("key"), "conv").unionByName(
        lengths.filter("n = 0").select(F.lit(ROOT).alias("key"), "conv")).filter("conv IS NOT NULL")
    joined = ends.groupBy("key", F.floor(F.col("conv") / RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    digests = joined.repartition("key").sortWithinPartitions("key", "range").mapInArrow(_digests, "key binary, ends_sha256 string")

    # A node right below the root needs no look-up: it asks for itself, so that these nodes don't all meet in one task.
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_id"))
    parent = F.when(F.col("depth") > 1, _name("path", 2)).otherwise(F.col("key"))
    or_none = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return nodes.withColumn("parent", parent).join(parents, "parent").join(sums.withColumnRenamed("saved", "saved_below"), "key", "left").join(
        digests, "key", "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 1, F.col("parent_id")).when(F.col("depth") == 1, F.lit(first).cast("long")).alias("parent_conv_id"),
        "n_convs", or_none("children").alias("n_children"), (F.col("leaf") + or_none("leaves")).alias("n_leaves"),
        (F.col("saved") + or_none("saved_below")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
