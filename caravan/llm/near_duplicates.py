"""Near-duplicate documents: a similarity join on word shingles through MinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType, LongType, StructType

from caravan.llm.components import connected_components
from caravan.llm.scratch import Scratch
from caravan.llm.words import Words, in_parts, mix

SIMILARITY = 0.8
TREES = 10
DEPTH = 8
RECALL = 0.99
BLOCK = 512  # texts of one block
BLOCK_BYTES = 1 << 23  # of their sets of shingles
COLUMNS = 4096  # shingles counted at once


def prefix_length(similarity: float, trees: int, depth: int, recall: float) -> int:
    """The longest prefix of a signature on which a pair of the given similarity agrees in at
    least one tree with probability ``recall``."""
    return next((n for n in range(depth, 1, -1)
                 if 1 - (1 - similarity ** n) ** trees >= recall), 1)


def signatures(trees: int, depth: int, length: int):
    """A function of a text column: the hash of the text's set of shingles, one key for each tree,
    equal for texts whose signatures share the first ``length`` values there, and a sketch with one
    byte of every value of the signature."""
    seeds = mix(np.arange(1, trees * depth + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    @in_parts
    def signature(texts: pa.Array) -> pa.Array:
        hashes, first = Words(texts).shingles()
        some = np.flatnonzero(np.diff(first) > 0)
        n = len(texts)
        whole = np.zeros(n, np.int64)
        keys = np.zeros((len(some), trees), np.uint64)
        sketch = np.zeros((n, trees * depth), np.uint8)
        for i in some:
            whole[i] = np.unique(hashes[first[i]:first[i + 1]]).sum(dtype=np.uint64).view(np.int64)
        for tree in range(trees) if len(some) else ():
            key = np.full(len(some), tree + 1, np.uint64)
            for level in range(depth):
                seed = seeds[tree * depth + level]
                least = np.minimum.reduceat((hashes ^ seed) * (seed | np.uint64(1)), first[some])
                key = mix(key * np.uint64(31) + least)
                sketch[some, tree * depth + level] = mix(least) >> np.uint64(56)
                if level + 1 == length:
                    keys[:, tree] = key
        per_text = np.zeros(n + 1, np.int32)
        per_text[some + 1] = trees
        lists = pa.ListArray.from_arrays(np.cumsum(per_text, dtype=np.int32),
                                         pa.array(keys.reshape(-1).view(np.int64)))
        return pa.StructArray.from_arrays(
            [pa.array(whole), lists, pa.array(list(map(bytes, sketch)), pa.binary())],
            ["shingles", "keys", "sketch"])

    return arrow_udf(lambda texts: signature(texts),
                     "struct<shingles:bigint, keys:array<bigint>, sketch:binary>")


def least_agreement(similarity: float, values: int) -> float:
    """Five standard deviations below the number of signature values, of ``values``, on which
    two texts of the given similarity agree on average. One pair in a million has fewer."""
    return values * similarity - 5 * (values * similarity * (1 - similarity)) ** 0.5


@in_parts
def _shingle_sets(texts: pa.Array) -> pa.Array:
    hashes, first = Words(texts).shingles()
    sets = [np.unique(hashes[a:b]) for a, b in zip(first, first[1:])]
    whole = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
    return pa.StructArray.from_arrays(
        [pa.array(whole.view(np.int64)), pa.array([s.tobytes() for s in sets], pa.binary())],
        ["hash", "set"])


shingle_set = arrow_udf(lambda texts: _shingle_sets(texts),
                        StructType().add("hash", LongType()).add("set", BinaryType()))


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values of each set, or list with repetitions, are in each other one."""
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    order = np.argsort(column, kind="stable")
    order = order[times[column[order]] > 1]
    row, column = row[order], (np.cumsum(times > 1) - 1)[column[order]]
    shared = np.zeros((len(sets), len(sets)))
    for start in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), min(COLUMNS, column[-1] + 1 - start)), np.float32)
        np.add.at(has, (row[a:b], column[a:b] - start), 1)
        shared += has @ (has > 0).astype(np.float32).T
    return shared


def _groups(cells: pa.Array, trees: pa.Array):
    """For each cell its members' values by name, and which two of them are to be compared there:
    those of the cell's two blocks, or any two of its only block, that meet in no earlier tree."""
    members = cells.flatten()
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(cells).to_numpy())])
    values = {f.name: pc.struct_field(members, f.name) for f in members.type}
    keys = values.pop("keys").flatten().to_numpy().reshape(len(members), -1)
    block, other = (values.pop(name).to_numpy() for name in ("block", "other"))
    for a, b, tree in zip(at, at[1:], trees.to_pylist()):
        due = block[a:b, None] == other[a:b]
        np.fill_diagonal(due, False)
        for earlier in keys[a:b, :tree].T:
            due &= earlier[:, None] != earlier
        yield {name: v.slice(a, b - a) for name, v in values.items()}, due


def candidates(least: float):
    """A function of cells and their trees: the places of the members that have another to be
    compared with, whose sketch has the same byte at ``least`` places or more."""
    def found(cells: pa.Array, trees: pa.Array) -> pa.Array:
        out = []
        for values, due in _groups(cells, trees):
            if due.any():
                sketch = np.frombuffer(b"".join(values["sketch"].to_pylist()), np.uint8)
                same = np.zeros(due.shape, np.int16)
                for place in sketch.reshape(len(due), -1).T.copy():
                    same += place[:, None] == place
                due &= same >= least
            out.append(np.flatnonzero(due.any(axis=1)))
        return pa.array(out, pa.list_(pa.int32()))

    return arrow_udf(lambda cells, trees: found(cells, trees), "array<int>")


def linked(similarity: float):
    """A function of cells and their trees: the members with a link, as their place, the place of
    one member of their connected group, and the number of documents they are linked to."""
    def found(cells: pa.Array, trees: pa.Array) -> pa.Array:
        out = []
        for values, due in _groups(cells, trees):
            links = []
            if due.any():
                sets = [np.frombuffer(s, np.uint64) for s in values["set"].to_pylist()]
                size, shared = np.array(list(map(len, sets))), shared_counts(sets)
                due &= shared / (size[:, None] + size - shared) >= similarity
                counts = due @ values["copies"].to_numpy()
                links = [{"at": i, "root": root, "links": counts[i]}
                         for i, root in enumerate(_roots(due)) if counts[i]]
            out.append(links)
        return pa.array(out, pa.list_(pa.struct(
            [("at", pa.int32()), ("root", pa.int32()), ("links", pa.int64())])))

    return arrow_udf(lambda cells, trees: found(cells, trees),
                     "array<struct<at:int, root:int, links:bigint>>")


def _roots(near: np.ndarray) -> np.ndarray:
    """The first member of each member's connected group."""
    roots = np.full(len(near), -1)
    for i in range(len(near)):
        reached = np.array([i]) if roots[i] < 0 else ()
        while len(reached):
            roots[reached] = i
            reached = np.flatnonzero(near[reached].any(axis=0) & (roots < 0))
    return roots


def _cells(meetings: DataFrame, blocks: Column, *values: str) -> DataFrame:
    """The meetings under each key, dealt into ``blocks`` blocks, with a row ``(key, tree,
    members)`` for every two blocks and for each block alone."""
    return (meetings.withColumn("blocks", blocks.cast("int"))
            .withColumn("block", F.pmod(F.xxhash64("shingles"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .groupBy("key", "tree", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct("keys", "block", "other", *values)).alias("members"))
            .where(F.size("members") > 1).select("key", "tree", "members"))


def near_duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY, trees: int = TREES,
                           depth: int = DEPTH, recall: float = RECALL) -> DataFrame:
    """``(id, class_id, links)`` for every document that has a near duplicate.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    at least ``similarity``; classes are the connected groups of linked documents, named by
    their smallest id, and ``links`` counts the documents that a document is linked to.

    Documents with equal sets of shingles are first reduced to one. The others meet where their
    signatures share a prefix in a tree, and all that meet are compared, each pair in the first
    tree where it meets: first by sketches, then by the sets of those whose sketches are alike.
    Large groups are compared block by block, and a block passes on counts and one edge per
    document, so no task holds a whole group and no pair is written out.

    Texts without a word, null texts and rows without an id have no near duplicates. Rows that
    repeat an id count as one document.
    """
    length = prefix_length(similarity, trees, depth, recall)
    alike = least_agreement(similarity, trees * depth)
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        rows = docs.where(F.col(id).isNotNull()).select(
            F.col(id).alias("id"), F.col(text).alias("text"))
        signed = scratch.table(
            rows.select("id", signatures(trees, depth, length)("text").alias("s"))
            .select("id", "s.*").where(F.size("keys") > 0))
        owners = scratch.table(signed.select("id", "shingles").distinct())
        copies = scratch.table(owners.groupBy("shingles").agg(
            F.min("id").alias("first"), F.count("*").alias("copies")))
        sets = scratch.table(
            signed.groupBy("shingles").agg(F.min(F.struct("keys", "sketch")).alias("s"))
            .select("shingles", "s.*"))
        meetings = sets.select("shingles", F.posexplode("keys").alias("tree", "key"))
        shared = meetings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
        cells = _cells(meetings.join(shared, "key").join(sets, "shingles"),
                       F.ceil(F.col("size") / BLOCK), "shingles", "sketch")
        near = scratch.table(
            cells.select("key", "tree", "members", candidates(alike)("members", "tree").alias("at"))
            .select("key", "tree", F.explode(F.transform(
                "at", lambda i: F.col("members")[i]["shingles"])).alias("shingles")).distinct())

        chosen = near.select("shingles").distinct().join(copies, "shingles")
        texts = scratch.table(
            rows.join(chosen.withColumnRenamed("first", "id"), "id")
            .select("id", "shingles", "copies", shingle_set("text").alias("s"))
            .where("s.hash = shingles").select("id", "shingles", "copies", "s.set")
            .dropDuplicates(["shingles"]).join(sets.select("shingles", "keys"), "shingles"))
        sizes = (near.join(texts.select("shingles", F.length("set").alias("bytes")), "shingles")
                 .groupBy("key").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes")))
        cells = _cells(near.join(sizes, "key").join(texts, "shingles"),
                       F.ceil(F.greatest(F.col("size") / BLOCK, F.col("bytes") / BLOCK_BYTES)),
                       "shingles", "id", "copies", "set")
        links = scratch.table(
            cells.select("members", linked(similarity)("members", "tree").alias("found"))
            .select(F.explode(F.transform("found", lambda f: F.struct(
                F.col("members")[f["at"]]["shingles"].alias("shingles"),
                F.col("members")[f["at"]]["id"].alias("a"),
                F.col("members")[f["root"]]["id"].alias("b"), f["links"].alias("links"))))
                .alias("l")).select("l.*"))
        equal = owners.join(copies.where("copies > 1"), "shingles").select(
            F.col("id").alias("a"), F.col("first").alias("b"))
        classes = connected_components(links.select("a", "b").union(equal), scratch)
        counts = copies.join(links.groupBy("shingles").agg(F.sum("links").alias("others")),
                             "shingles", "left").select(
            "shingles", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"))
        counts = (owners.join(counts.where("links > 0"), "shingles")
                  .groupBy("id").agg(F.sum("links").alias("links")))
        return scratch.result(classes.join(counts, "id").select(
            F.col("id").alias(id), F.col("component").alias("class_id"), "links"))


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text",
                         **options) -> DataFrame:
    """The documents with one of each near-duplicate class, that with the smallest id. Rows
    without an id stay."""
    classes = near_duplicate_classes(docs, id, text, **options)
    dropped = classes.where(F.col(id) != F.col("class_id")).select(F.col(id).alias("dropped_id"))
    return docs.join(dropped, docs[id] == dropped["dropped_id"], "left_anti")
