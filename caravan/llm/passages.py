"""Passages that repeat across documents, found through compact windows of min-hashes."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType

from caravan.llm.components import connected_components
from caravan.llm.scratch import Scratch
from caravan.llm.words import SHINGLE, Words, in_parts, in_parts_of_lists, mix

MIN_WORDS = 50
SIMILARITY = 0.8
HASHES = 2
RECALL = 0.99
BLOCK = 512  # regions of one block
REMAINDERS = 1 << 16  # of shingle hashes, counted to tell rare shingles from frequent ones


def signatures_needed(similarity: float, hashes: int, recall: float) -> int:
    """The number of independent signatures of which two passages of the given similarity share at
    least one with probability ``recall``."""
    return next(n for n in range(1, 1000) if 1 - (1 - similarity ** hashes) ** n >= recall)


def compact_windows(values: np.ndarray, width: int) -> np.ndarray:
    """``(left, centre, right)`` of every compact window of at least ``width`` values: any
    subsequence inside the window that contains its centre has its least value there.

    The windows are the nodes of the sequence's Cartesian tree. Only values that are the least
    of some ``width`` neighbours have a window so wide, and the next smaller value of one of
    these is again one of them, so the tree is built over these few alone.
    """
    least = _running(np.minimum, values, width)
    edge = np.zeros(width - 1, np.uint64)
    reach = _running(np.maximum, np.concatenate([edge, least, edge]), width)
    centre = np.flatnonzero(values == reach)
    few = values[centre].tolist()
    before, after, stack = [-1] * len(few), [len(few)] * len(few), []
    for i, value in enumerate(few):
        while stack and value < few[stack[-1]]:
            after[stack.pop()] = i
        if stack:
            before[i] = stack[-1]
        stack.append(i)
    bounds = np.concatenate([centre, [len(values), -1]])
    return np.column_stack([bounds[before] + 1, centre, bounds[after] - 1])


def _running(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    out, covered = values, 1
    while covered * 2 <= width:
        out, covered = least_or_most(out[:-covered], out[covered:]), covered * 2
    rest = width - covered
    return least_or_most(out[:len(out) - rest], out[rest:]) if rest else out


def signed_windows(shingles: np.ndarray, gaps: np.ndarray, width: int, seeds: np.ndarray):
    """``(signatures, first, last)``: the subsequences of ``width`` shingles, grouped while
    their least values under all hash functions stay the same. Compact windows of the single
    functions are intersected; first and last bound every subsequence of the group. ``gaps`` are
    the places between texts, which no subsequence contains: their value is less than any other."""
    starts, tables = [], []
    for seed in seeds:
        values = (shingles ^ seed) * (seed | np.uint64(1)) | np.uint64(1)
        values[gaps] = 0
        windows = compact_windows(values, width)
        left, centre, right = windows.T
        opens = np.maximum(left, centre - width + 1)
        held = opens <= np.minimum(centre, right - width + 1)
        starts.append(opens[held])
        tables.append((windows[held], values))
    cells = np.unique(np.concatenate(starts))
    key, inside = np.zeros(len(cells), np.uint64), np.ones(len(cells), bool)
    first, last = np.zeros(len(cells), np.int64), np.full(len(cells), len(shingles) - 1)
    for opens, (windows, values) in zip(starts, tables):
        left, centre, right = windows[np.searchsorted(opens, cells, "right") - 1].T
        inside &= values[centre] > 0
        key = mix(key * np.uint64(31) + values[centre])
        first = np.maximum(first, np.maximum(left, centre - width + 1))
        last = np.minimum(last, np.minimum(right, centre + width - 1))
    key[~inside] = 0
    runs = np.flatnonzero(np.append(True, key[1:] != key[:-1]))  # repetitive text repeats its keys
    first, last = np.minimum.reduceat(first, runs), np.maximum.reduceat(last, runs)
    inside = inside[runs]
    return key[runs][inside], first[inside], last[inside]


def window_signatures(min_words: int, hashes: int, signatures: int):
    """A function of a text column: its windows, signed in each of ``signatures`` ways with hash
    functions of their own, and their byte ranges in the text."""
    width = min_words - SHINGLE + 1
    seeds = mix(np.arange(1, signatures * hashes + 1, dtype=np.uint64)
                * np.uint64(0xD1B54A32D192ED03)).reshape(signatures, hashes)

    @in_parts
    def windows(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        shingles, at = words.shingles()
        long = np.flatnonzero(np.diff(at) >= width)
        sizes, parts = np.zeros(len(texts) + 1, np.int64), [np.zeros((0, 4), np.int64)]
        if len(long):
            counts = at[long + 1] - at[long] + 1  # with the gap after each text
            begin = np.concatenate([[0], np.cumsum(counts)])
            sequence = np.zeros(begin[-1], np.uint64)
            for i, start in zip(long, begin):
                sequence[start:start + at[i + 1] - at[i]] = shingles[at[i]:at[i + 1]]
            for own in seeds:
                key, first, last = signed_windows(sequence, begin[1:] - 1, width, own)
                which = np.searchsorted(begin, first, "right") - 1
                to_word = words.first[long[which]] - begin[which]
                parts.append(np.column_stack([
                    long[which], key.view(np.int64), words.start[first + to_word],
                    words.end[last + to_word + SHINGLE - 1]]))
        found = np.concatenate(parts)
        found = found[np.argsort(found[:, 0], kind="stable")]
        sizes[1:] = np.bincount(found[:, 0], minlength=len(texts))
        items = pa.StructArray.from_arrays(
            [pa.array(found[:, 1]), pa.array(found[:, 2].astype(np.int32)),
             pa.array(found[:, 3].astype(np.int32))], ["key", "start", "end"])
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), items)

    return arrow_udf(lambda texts: windows(texts),
                     "array<struct<key:bigint, start:int, end:int>>")


def rarest_shingles(least: int, counts: np.ndarray):
    """A function of a text column: so many of the text's rarest shingles that two texts with
    ``least`` shingles in common have one of these in common. ``counts`` tells how frequent the
    shingles are whose hash has the same remainder."""
    @in_parts
    def rarest(texts: pa.Array) -> pa.Array:
        shingles, at = Words(texts).shingles()
        times = counts[shingles % np.uint64(len(counts))]
        chosen = []
        for a, b in zip(at, at[1:]):
            order = np.lexsort((shingles[a:b], times[a:b]))[:max(0, b - a - least + 1)]
            chosen.append(np.unique(shingles[a:b][order]).view(np.int64))
        return pa.array(chosen, pa.list_(pa.int64()))

    return arrow_udf(lambda texts: rarest(texts), "array<bigint>")


@in_parts
def _remainders(texts: pa.Array) -> pa.Array:
    shingles, at = Words(texts).shingles()
    return pa.ListArray.from_arrays(at.astype(np.int32),
                                    pa.array((shingles % np.uint64(REMAINDERS)).astype(np.int32)))


shingle_remainders = arrow_udf(lambda texts: _remainders(texts), ArrayType(IntegerType()))


def passage_finder(min_words: int, similarity: float):
    """A function of two texts' shingles, given as which of the second's are in the first, and a
    function that tells which of the first's are in the second: the first and last place of each
    passage of the first that is also in the second, with the share of its shingles found there."""
    width = min_words - SHINGLE + 1
    needed = 2 * similarity / (1 + similarity) * width  # of the shingles of equally long passages

    def dense(found: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(found)])
        return np.flatnonzero(total[width:] - total[:-width] >= needed)

    def passages(theirs: np.ndarray, ours: Callable[[], np.ndarray]) -> list[tuple[int, int, float]]:
        if len(theirs) < width or not len(dense(theirs)) or len(found := ours()) < width:
            return []
        opens = dense(found)
        runs = np.split(opens, np.flatnonzero(np.diff(opens) > width) + 1)
        ends = [(run[0], run[-1] + width - 1) for run in runs if len(run)]
        return [(first, last, found[first:last + 1].mean()) for first, last in ends]

    return passages


def _spans(words: Words, text: int, passages: list[tuple[int, int, float]]) -> list[dict]:
    """The byte ranges of passages in a text."""
    origin = words.first[text]
    return [{"start": words.start[origin + first], "end": words.end[origin + last + SHINGLE - 1],
             "shared": shared} for first, last, shared in passages]


def shared_passages(min_words: int, similarity: float):
    """A function of two text columns: the byte ranges of the passages of the first that are also in
    the second, with the share of their shingles found there."""
    passages = passage_finder(min_words, similarity)

    @in_parts
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        words = Words(one)
        (a, at), (b, bt) = words.shingles(), Words(other).shingles()

        def compare(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, float]]:
            return passages(np.isin(y, x), lambda: np.isin(x, y))

        return pa.array([
            _spans(words, i, compare(a[at[i]:at[i + 1]], b[bt[i]:bt[i + 1]]))
            for i in range(len(one))], pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("shared", pa.float64())])))

    return arrow_udf(lambda one, other: shared(one, other),
                     "array<struct<start:int, end:int, shared:double>>")


def further_matches(min_words: int, similarity: float):
    """A function of arrays of regions that share a signature: the passages that the ``own`` ones
    have in common with regions of other documents. Any two regions with a passage in common are
    connected by what is reported, directly or through others; those that aren't ``own`` already are.

    The regions of many arrays are hashed at once. A region needs enough shingles that another
    document under the same signature has too; most have not, and only the others are compared."""
    passages = passage_finder(min_words, similarity)
    least = 2 * similarity / (1 + similarity) * (min_words - SHINGLE + 1)

    @in_parts_of_lists("region")
    def matches(cells: pa.Array) -> pa.Array:
        sizes, items = pc.list_value_length(cells).to_numpy(), cells.flatten()
        who, own = (pc.struct_field(items, f).to_numpy(zero_copy_only=False) for f in ("who", "own"))
        length = pc.binary_length(pc.struct_field(items, "region")).to_numpy()
        words = Words(pc.struct_field(items, "region"))
        shingles, at = words.shingles()
        counts = np.diff(at)
        first = np.concatenate([[0], np.cumsum(sizes)])
        cell = np.repeat(np.arange(len(sizes)), sizes)
        code = mix(shingles ^ np.repeat(mix(cell.astype(np.uint64) + np.uint64(1)), counts))
        total = np.concatenate([[0], np.cumsum(_held_by_several(code, np.repeat(who, counts)))])
        alive = total[at[1:]] - total[at[:-1]] >= least

        def compare(i: int, j: int, theirs: np.ndarray, ours: Callable) -> tuple[list[dict], bool]:
            """The passages of i that j has, and whether they hold the middle of i."""
            spans = _spans(words, i, passages(theirs, ours))
            return ([{"at": i - first[cell[i]], "other": j - first[cell[i]]} | s for s in spans],
                    any(s["start"] <= length[i] / 2 <= s["end"] for s in spans))

        found = [[] for _ in sizes]
        for c in np.unique(cell[alive & own]):
            members = first[c] + np.flatnonzero(alive[first[c]:first[c + 1]])
            regions = [shingles[at[m]:at[m + 1]] for m in members]
            found[c] = _linked(members, own[members], who[members], regions, least, compare)
        return pa.array(found, pa.list_(pa.struct(
            [("at", pa.int32()), ("other", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
             ("shared", pa.float64())])))

    return arrow_udf(lambda cells: matches(cells), "array<struct<at:int, other:int, start:int, "
                                                   "end:int, shared:double>>")


def _held_by_several(code: np.ndarray, who: np.ndarray) -> np.ndarray:
    """Whether more than one document has the shingle, for every one."""
    if not len(code):
        return np.zeros(0, bool)
    order = np.argsort(code)
    code, who = code[order], who[order]
    opens = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
    several = np.minimum.reduceat(who, opens) != np.maximum.reduceat(who, opens)
    out = np.empty(len(code), bool)
    out[order] = np.repeat(several, np.diff(np.append(opens, len(code))))
    return out


def _marked(places: np.ndarray, size: int) -> np.ndarray:
    marks = np.zeros(size, bool)
    marks[places] = True
    return marks


def _linked(members: np.ndarray, own: np.ndarray, who: np.ndarray, regions: list[np.ndarray],
            least: float, compare) -> list[dict]:
    """The passages of the ``own`` members. Two members are compared if they have ``least`` shingles
    in common, unless links connect them already; those that aren't ``own`` are connected."""
    different, place = np.unique(np.concatenate(regions), return_inverse=True)
    at = np.concatenate([[0], np.cumsum([len(r) for r in regions])])
    group = np.where(own, np.arange(1, len(own) + 1), 0)
    found = []
    for i in np.flatnonzero(own):
        apart = (group != group[i]) & (who != who[i]) & ~(own & (np.arange(len(own)) < i))
        if not apart.any():
            continue
        mine = place[at[i]:at[i + 1]]
        inside = _marked(mine, len(different))[place]
        shared = np.add.reduceat(inside, at[:-1], dtype=np.int64)
        near = np.flatnonzero(apart & (shared >= least))
        for j in near[np.argsort(-shared[near], kind="stable")]:
            if group[i] == group[j]:
                continue
            theirs, other = inside[at[j]:at[j + 1]], place[at[j]:at[j + 1]]
            ours = cache(lambda other=other: _marked(other, len(different))[mine])
            spans, whole = compare(members[i], members[j], theirs, ours)
            found += spans
            if spans and own[j]:
                back, both = compare(members[j], members[i], ours(), lambda theirs=theirs: theirs)
                found += back
                whole &= both
            if whole:
                group[group == group[j]] = group[i]
    return found


def _with_rare_shingles_in_common(regions: DataFrame, least: int) -> DataFrame:
    """The regions that share a rare shingle with another document's region under the same key, one
    of the two being ``own``. Others can't have ``least`` shingles in common, so however many
    documents hold a frequent phrase, they aren't compared for its sake."""
    counts = np.zeros(REMAINDERS, np.int64)
    for r in (regions.select(F.explode(shingle_remainders("region")).alias("r"))
              .groupBy("r").count().collect()):  # REMAINDERS rows at most
        counts[r["r"]] = r["count"]
    rare = regions.select("key", "id", "start", "own", F.explode(
        rarest_shingles(least, counts)("region")).alias("shingle"))
    rare = rare.withColumn("meet", F.xxhash64("key", "shingle")).drop("shingle")
    met = (rare.groupBy("meet").agg(F.min("id").alias("low"), F.max("id").alias("high"),
                                    F.max("own").alias("own"))
           .where("own and low <> high").select("meet"))
    alive = rare.join(met, "meet", "left_semi").select("key", "id", "start").distinct()
    return regions.join(alive, ["key", "id", "start"], "left_semi")


def _cells(regions: DataFrame) -> DataFrame:
    """The regions under each key in blocks, every two blocks of a key together."""
    sizes = regions.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id", "start"), F.col("blocks")).cast("int")
    return (regions.join(sizes, "key").withColumn("block", block)
            .withColumn("opposite", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .where("blocks = 1 or block <> opposite")
            .groupBy("key", F.least("block", "opposite"), F.greatest("block", "opposite"))
            .agg(F.collect_list(F.struct("id", F.xxhash64("id").alias("who"), "own", "start",
                                         "region")).alias("cell"))
            .where(F.exists("cell", lambda c: c["own"])).select("cell"))


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS, similarity: float = SIMILARITY,
                      hashes: int = HASHES, recall: float = RECALL) -> DataFrame:
    """``(id, start, end, shared, other_id, class_id)``: the passages of at least ``min_words`` words that
    another document repeats, exactly or with a similarity of at least ``similarity``. ``start``
    and ``end`` are byte offsets in the UTF-8 text; ``other_id`` also has the passage. Not every pair
    with a passage in common has a row, but its documents have the same ``class_id``, the smallest id
    of all that such pairs connect.

    Documents meet where subsequences of their word shingles have the same signature, in any of as
    many independent ones as passages of that similarity need to meet with probability ``recall``.
    Each is compared with the first and the last document that share it, only over the region where
    they meet; then both regions must hold the passage. One that isn't so linked to the first document
    is compared with all others that share the signature, block by block, unless links found before
    connect the two. Of the many under a frequent signature, those that can't have enough shingles in
    common are left out.

    Null texts, texts under ``min_words`` words and rows without an id have no passages. A
    passage that repeats only inside one document isn't reported. Rows that repeat an id count
    as one document.
    """
    with Scratch(docs.sparkSession, "passages") as scratch:
        rows = docs.where(F.col(id).isNotNull()).select(
            F.col(id).alias("id"), F.col(text).alias("text"))
        signed = window_signatures(min_words, hashes, signatures_needed(similarity, hashes, recall))
        windows = rows.select("id", F.explode(signed("text")).alias("w")).select("id", "w.*")
        alike = Window.partitionBy("key")  # one shuffle, and no group is held in memory
        meetings = scratch.table(
            windows.withColumn("low", F.min("id").over(alike))
            .withColumn("high", F.max("id").over(alike)).where("low <> high").drop("low", "high"))
        place = F.struct("id", "start", "end")
        ends = meetings.groupBy("key").agg(F.min(place).alias("low"), F.max(place).alias("high"))
        pairs = scratch.table(
            meetings.join(ends, "key")
            .select("id", "start", "end", F.explode(F.array("low", "high")).alias("other"))
            .where("id <> other.id").groupBy(F.col("id").alias("a"), F.col("other.id").alias("b"))
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("other.start").alias("b_start"), F.max("other.end").alias("b_end")))
        regions = pairs.select("a", "b", F.inline(F.array(
            F.struct(F.col("a").alias("id"), F.lit(True).alias("own"), "start", "end"),
            F.struct(F.col("b").alias("id"), F.lit(False).alias("own"),
                     F.col("b_start").alias("start"), F.col("b_end").alias("end")))))
        cut = F.expr("cast(substring(cast(text as binary), start + 1, end - start) as string)")
        found = (
            rows.join(regions, "id").select("a", "b", "own", "start", cut.alias("region"))
            .groupBy("a", "b").agg(F.max(F.when(F.col("own"), F.col("start"))).alias("start"),
                                   F.max(F.when(F.col("own"), F.col("region"))).alias("region"),
                                   F.max(F.when(~F.col("own"), F.col("region"))).alias("other"))
            .select("a", "b", "start", F.explode(
                shared_passages(min_words, similarity)("region", "other")).alias("p")))
        found = scratch.table(found.select(
            F.col("a").alias("id"), (F.col("start") + F.col("p.start")).alias("start"),
            (F.col("start") + F.col("p.end")).alias("end"), "p.shared", F.col("b").alias("other")))
        spans = found.select(F.col("id").alias("of"), F.col("other").alias("to"),
                             F.col("start").alias("opens"), F.col("end").alias("closes"))
        middle = (F.col("start") + F.col("end")) / 2  # all windows of a region have its middle
        partner = F.when(F.col("id") == F.col("low.id"), F.col("high.id")).otherwise(F.col("low.id"))
        unmatched = scratch.table(
            meetings.join(ends, "key").select("key", "id", "start", "end", partner.alias("partner"))
            .join(spans, (F.col("id") == F.col("of")) & (F.col("partner") == F.col("to"))
                  & middle.between(F.col("opens"), F.col("closes")), "left_anti").drop("partner"))
        shared = (meetings.join(unmatched.select("key").distinct(), "key", "left_semi")
                  .groupBy("key").agg(F.count("*").alias("size")).where("size > 2"))
        places = (unmatched.withColumn("own", F.lit(True))
                  .unionByName(meetings.withColumn("own", F.lit(False))).join(shared, "key")
                  .groupBy("key", "id", "start", "end", "size").agg(F.max("own").alias("own")))
        regions = scratch.table(rows.join(places, "id").select("id", "key", "own", "size", "start",
                                                               cut.alias("region")))
        least = math.ceil(2 * similarity / (1 + similarity) * (min_words - SHINGLE + 1))
        many = scratch.table(_with_rare_shingles_in_common(regions.where(F.col("size") > BLOCK), least))
        regions = regions.where(F.col("size") <= BLOCK).unionByName(many)
        def of_documents(p: Column) -> Column:
            one = F.col("cell")[p["at"]]
            return F.struct(one["id"].alias("id"), (one["start"] + p["start"]).alias("start"),
                            (one["start"] + p["end"]).alias("end"), p["shared"].alias("shared"),
                            F.col("cell")[p["other"]]["id"].alias("other"))

        further = (_cells(regions)
                   .select("cell", further_matches(min_words, similarity)("cell").alias("found"))
                   .select(F.explode(F.transform("found", of_documents)).alias("p")).select("p.*"))
        further = further.groupBy("id", "other", "start", "end").agg(F.max("shared").alias("shared"))
        found = scratch.table(found.unionByName(further))
        classes = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")),
                                       scratch)
        return scratch.result(found.join(classes, "id").select(
            F.col("id").alias(id), "start", "end", "shared", F.col("other").alias("other_id"),
            F.col("component").alias("class_id")))
