"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import functools
import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from caravan.llm.scratch import Scratch
from caravan.llm.words import in_parts

LENGTH = 2048
END = 0  # closes every document
LONG_RUN = 50_000  # characters of white space
GROUP = 100_000  # pieces packed together by one task
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@functools.cache
def encoding(ranks: str) -> tiktoken.Encoding:
    """The fast form of the tokenizer, from its file of ranked tokens and its added tokens."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    added = {t.content: i for i, t in described(ranks).get_added_tokens_decoder().items()}
    merges = {token: rank for token, rank in merges.items() if rank not in added.values()}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=added)


@functools.cache
def described(ranks: str) -> Tokenizer:
    """The tokenizer as its JSON file beside the ranked tokens describes it."""
    return Tokenizer.from_file(f"{os.path.splitext(ranks)[0]}.json")


def token_ids(text: str, ranks: str) -> list[int]:
    """The text's token ids. The fast tokenizer can't split very long runs of white space, so texts
    that have one go through the described one, which gives the same ids."""
    if len(text) >= LONG_RUN and re.search(rf"\s{{{LONG_RUN}}}", text):
        return described(ranks).encode(text, add_special_tokens=False).ids
    return encoding(ranks).encode(text, allowed_special="all")


def pieces(docs: DataFrame, ranks: str, id: str = "doc_id", text: str = "text",
           length: int = LENGTH) -> DataFrame:
    """``(id, piece, start, length, ids)``: the documents as token ids, each closed by ``END``.
    One longer than ``length`` is cut into pieces of that length, of which the first may be
    shorter. ``ids`` holds little-endian unsigned 32-bit numbers. A null text is empty."""

    @in_parts
    def parts_of(texts: pa.Array) -> pa.Array:
        sizes, starts, lengths, parts = [0], [], [], []
        for text in texts:
            ids = np.append(np.array(token_ids(text.as_py() or "", ranks), "<u4"),
                            np.array(END, "<u4"))
            cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
            if len(ids) < length:
                cuts = [0, len(ids)]
            sizes.append(len(cuts) - 1)
            for start, end in zip(cuts, cuts[1:]):
                starts.append(start)
                lengths.append(end - start)
                parts.append(ids[start:end].tobytes())
        items = pa.StructArray.from_arrays(
            [pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
             pa.array(parts, pa.binary())], ["start", "length", "ids"])
        return pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), items)

    cut = arrow_udf(lambda texts: parts_of(texts),
                    "array<struct<start:bigint, length:bigint, ids:binary>>")
    return (docs.select(F.col(id).alias("id"), F.posexplode(cut(text)).alias("piece", "p"))
            .select(F.col("id").alias(id), "piece", "p.start", "p.length", "p.ids"))


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """The given pieces with ``sequence_id`` and ``offset``, their place in a sequence of at most
    ``length`` tokens. The columns other than ``length`` are passed through, so leave out what
    is large.

    The pieces are dealt at random into groups that one task packs, each large enough for its
    lengths to fit together; a group wastes at most part of its last few sequences.
    """
    with Scratch(pieces.sparkSession, "packing") as scratch:
        pieces = scratch.table(pieces)
        groups = max(1, -(-pieces.count() // GROUP))
        dealt = pieces.withColumn(
            "sequence_id", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))

        def place(rows: pd.DataFrame) -> pd.DataFrame:
            sequence, offset = best_two_fit(rows["length"].to_numpy(), length)
            return rows.assign(sequence_id=rows["sequence_id"] * 2**32 + sequence, offset=offset)

        schema = dealt.withColumn("offset", F.lit(0).cast("long")).schema
        return scratch.result(dealt.groupBy("sequence_id").applyInPandas(place, schema))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and its offset there.

    Each bin takes the longest item that is left and then, again and again, the longest that
    fits. If a gap stays, the smallest item goes back for the two that fill its place and the gap
    best, where two fill more.
    """
    left: dict[int, list[int]] = defaultdict(list)
    for item, size in enumerate(lengths.tolist()):
        left[size].append(item)
    present = sum(1 << size for size in left)  # a bit for each length that is left

    def longest(most: int) -> int:
        return (present & ((2 << most) - 1)).bit_length() - 1

    def take(size: int) -> int:
        nonlocal present
        item = left[size].pop()
        if not left[size]:
            present ^= 1 << size
        return item

    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while present:
        held, gap = [], capacity
        while gap and (size := longest(gap)) > 0:
            held.append((size, take(size)))
            gap -= size
        if gap and len(held) > 1:
            smallest, item = held[-1]
            two = _closest_two(left, longest, gap + smallest)
            if sum(two) > smallest:
                held[-1:] = [(size, take(size)) for size in two]
                left[smallest].append(item)
                present |= 1 << smallest
        at = 0
        for size, item in held:
            bins[item], offsets[item] = number, at
            at += size
        number += 1
    return bins, offsets


def _closest_two(left: dict[int, list[int]], longest, room: int) -> tuple[int, ...]:
    """The lengths of two items left whose sum is closest to ``room`` without exceeding it."""
    best: tuple[int, ...] = ()
    first = longest(room - 1)
    while first > 0 and 2 * first > sum(best):
        second = longest(min(first, room - first))
        if second == first and len(left[first]) < 2:
            second = longest(first - 1)
        if second > 0 and first + second > sum(best):
            best = (first, second)
            if first + second == room:
                break
        first = longest(first - 1)
    return best


def sequences(placed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of whole sequences, from placed pieces that still
    carry their ``ids``."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))),
                        lambda piece: F.hex(piece["ids"]))
    return placed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts, "")).alias("ids"))
