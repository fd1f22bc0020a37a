"""Near-duplicate documents: candidates from bands of least hashes, each verified exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import byte_values, flat_bytes, keyed, mix, range_hashes, slices, stored, word_spans
from credsift.operators.components import connected_components

#: Bands, here called trees, and how many values a band's path has at most.
TREES, DEEPEST = 32, 8

#: Documents that are compared with one another, or with as many others, in one task.
BLOCK = 1024


def prefix_depth(threshold: float, recall: float, trees: int = TREES, deepest: int = DEEPEST) -> int:
    """How long all paths are, whatever the texts: from the most, shortened until a
    pair at the threshold meets in some tree with probability ``recall``."""
    depth = deepest
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, in order; where each text's
    begin; and a hash of each text's whole sequence of words.  A shorter text
    is one run, a text without words none."""
    data, bounds = flat_bytes(texts)
    starts, ends, first = word_spans(data, bounds)
    hashes = range_hashes(byte_values(data), starts, ends)
    whole = range_hashes(hashes, first[:-1], first[1:])
    counts = np.diff(first)
    runs = np.where(counts < words, np.minimum(counts, 1), counts - words + 1)
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], runs)
    return range_hashes(hashes, begin, np.minimum(begin + words, np.repeat(first[1:], runs))), at, whole


def paths(docs: DataFrame, words: int, depth: int) -> DataFrame:
    """``(row, id, whole, size, nodes)``: for each text, a hash of its words, its
    number of words, and the trie node it reaches at ``depth`` in each tree, along
    the least shingles under as many hash functions."""
    factors = mix(np.arange(1, TREES * depth + 1, dtype=np.uint64)) | np.uint64(1)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            runs, at, whole = shingles(batch.column("text"), words)
            some = np.flatnonzero(np.diff(at))
            nodes = np.zeros((len(whole), TREES), np.uint64)
            for tree in range(TREES) if len(some) else ():
                node = np.full(len(some), tree + 1, np.uint64)
                for factor in factors[tree * depth: (tree + 1) * depth]:
                    node = mix(node + np.minimum.reduceat(runs * factor, at[some]))
                nodes[some, tree] = node
            lists = pa.ListArray.from_arrays(np.arange(0, nodes.size + 1, TREES, np.int32), nodes.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), pa.array(whole.view(np.int64)), pa.array(np.diff(at)), lists],
                names=["row", "id", "whole", "size", "nodes"])

    return docs.select("row", "id", "text").mapInArrow(
        walk, f"row long, id {docs.schema['id'].dataType.simpleString()}, whole long, size long, nodes array<long>")


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share: a product of membership matrices,
    some thousand shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    use = counts[place] > 1
    owner, place = owner[use], (np.cumsum(counts > 1) - 1)[place[use]]
    order = np.argsort(place, kind="stable")
    owner, place, shared = owner[order], place[order], np.zeros((len(sets), len(sets)), np.float32)
    total, step = np.zeros((len(sets), len(sets))), 4096
    for begin in range(0, int((counts > 1).sum()), step):
        i, j = np.searchsorted(place, [begin, begin + step])
        member = np.zeros((len(sets), step), np.float32)
        member[owner[i:j], place[i:j] - begin] = 1
        np.matmul(member, member.T, out=shared)
        total += shared
    return total


def _verified(threshold: float):
    def verify(group: pa.Table) -> pa.Table:
        """Links between the texts of one node, leaving out pairs that met in an earlier tree."""
        tree, left, right = (group.column(c)[0].as_py() for c in ("tree", "left", "right"))
        rows, block = group.column("row").to_numpy(), group.column("block").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("runs").to_pylist()]
        nodes = np.array(group.column("nodes").to_pylist(), np.int64)
        both, sizes = overlaps(sets), np.array([len(s) for s in sets])
        linked = both >= threshold * (sizes[:, None] + sizes[None, :] - both) - 1e-9
        np.fill_diagonal(linked, False)
        if left != right:
            linked &= block[:, None] != block[None, :]
        for earlier in range(tree):
            linked &= nodes[:, earlier][:, None] != nodes[:, earlier][None, :]
        links, label = linked.sum(axis=1), rows.copy()
        while True:
            least = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1))
            if (least == label).all():
                break
            label = least
        use = links > 0
        return pa.table({"row": rows[use], "label": label[use], "links": links[use].astype(np.int64)})

    return verify


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """``(row, id, class_id, n_links, class_size, kept)`` for every row.

    Two texts are linked when their sets of ``words``-word runs have a Jaccard
    similarity of at least ``threshold``; linked texts, directly or through
    others, are a class, named by its first row's id.  That row is ``kept``.
    ``n_links`` counts the other different texts that a text is linked to.
    Texts with the same words in the same order are one text, and so are all
    null, empty and blank ones.

    Texts meet where their whole paths, of one length for all texts, reach the
    same node in one of the trees.  Nodes with the same members are visited once.  The members of a
    large node are compared in blocks, each pair of blocks in a task of its
    own, which returns counts and classes but no pairs."""
    docs = keyed(df, id_col, text_col)
    signed = stored(paths(docs, words, prefix_depth(threshold, recall)), "paths")
    texts = signed.groupBy("whole", "size").agg(F.min("row").alias("first"), F.count("*").alias("copies"))
    first = signed.join(texts.select(F.col("first").alias("row")), "row", "left_semi").filter("size > 0")
    at = first.select("row", F.posexplode("nodes").alias("tree", "node"))
    members = at.groupBy("tree", "node").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("who"), F.min("row").alias("least"))
    visited = members.filter("n > 1").groupBy("n", "who", "least").agg(F.min(F.struct("tree", "node")).alias("at")).select("n", "at.*")
    meetings = at.join(visited, ["tree", "node"]).groupBy("row").agg(F.collect_list(F.struct("tree", "node", "n")).alias("meetings"))
    around = docs.select("row", "text").join(meetings.join(first.select("row", "nodes"), "row"), "row")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b, "text")):
            runs, at, _ = shingles(batch.column("text"), words)
            unique = [np.unique(runs[i:j]).tobytes() for i, j in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(unique, pa.binary()), batch.column("nodes"), batch.column("meetings")],
                names=["row", "runs", "nodes", "meetings"])

    compared = around.mapInArrow(
        sets, "row long, runs binary, nodes array<long>, meetings array<struct<tree: int, node: long, n: long>>")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = compared.select("row", "runs", "nodes", F.inline("meetings")).withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks"))).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = stored(placed.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).groupBy(
        "tree", "node", "left", "right").applyInArrow(_verified(threshold), "row long, label long, links long"), "links")

    classes = connected_components(found.select("row", "label"))
    links = found.groupBy("row").agg(F.sum("links").alias("n_links")).join(classes.withColumnRenamed("node", "row"), "row")
    joined = texts.join(links.withColumnRenamed("row", "first"), "first", "left").withColumn("class", F.coalesce("component", "first"))
    named = joined.groupBy("class").agg(F.sum("copies").alias("class_size")).join(
        signed.select(F.col("row").alias("class"), F.col("id").alias("class_id")), "class")
    each = joined.select("whole", "size", "class", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")).join(named, "class")
    return signed.drop("nodes").join(each, ["whole", "size"]).select(
        "row", "id", "class_id", "n_links", "class_size", (F.col("row") == F.col("class")).alias("kept"))


def document_classes(df: DataFrame) -> DataFrame:
    """Per document, its class of near-duplicates and how many other texts it is linked to."""
    return near_duplicates(df).drop("row").withColumnRenamed("id", "doc_id")
