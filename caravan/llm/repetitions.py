"""Periodic runs: stretches of words that say the same phrase at least four times in a row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caravan.llm.words import in_parts, mix, utf8

LEAST_WORDS = 6
LEAST_EXPONENT = 4
SLICE = 1 << 22  # words compared at once

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def find_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, runs, collapsed)`` of every document.

    A word is a stretch without ASCII white space, told apart exactly. ``runs`` is an
    ``array<struct<start, length, period>>`` in words from 0, by start and then period: every
    stretch of at least six words that repeats its first ``period`` words at least four times,
    with the smallest such period, as far as it goes in both directions. ``collapsed`` is the
    text's words joined by single spaces, without the repeats: of each run its first ``period``
    words stay. Null and empty texts have no runs and collapse to an empty text; a repeated row
    gets the same result each time.
    """
    docs = docs.select(F.col(id).alias(id), F.col(text).cast("string").alias("collapsed"))
    schema = StructType([docs.schema[0], *StructType.fromDDL(
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string").fields])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = _search(batch.column(1)).flatten()
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, collapsed],
                                             names=[id, "runs", "collapsed"])

    return docs.mapInArrow(search, schema)


def periodic_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, end, period)`` of every run of a stream of numbered words.

    As the stream grows, each completed block of a power of two of words gets a catcher: it
    compares the latest words, as many as the block has, with its own after every further word,
    while these lie one to two block lengths behind it. Equality is a square, and squares of one
    period whose blocks adjoin belong to one run, which is then followed to both its ends. A run
    of four periods holds such a block for its period, so none is missed. The comparisons of one
    block size are made for the whole stream at once, smaller sizes first; what lies in a run
    with a shorter period is a multiple of it and is passed over.
    """
    n = len(words)
    found = [np.zeros((0, 3), np.int64)]
    reach = np.zeros(n + 1, np.int64)  # how far runs that have begun by a word extend
    blocks, size = mix(words.astype(np.uint64)), 1
    while LEAST_EXPONENT * size <= n:
        caught = np.flatnonzero(blocks[size:] == np.repeat(blocks[::size], size)[:len(blocks) - size])
        block = caught // size * size
        new = reach[block] < caught + 2 * size
        block, period = block[new], (caught + size - block)[new]
        runs = _followed(words, block, period, size)
        if len(runs):
            found.append(runs)
            np.maximum.at(reach, runs[:, 0], runs[:, 1])
            reach = np.maximum.accumulate(reach)
        blocks = mix(blocks[:-size] * np.uint64(3) + blocks[size:])
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]
    return tuple(runs[np.lexsort((runs[:, 2], runs[:, 0]))].T)


def _followed(words: np.ndarray, block: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """The runs behind squares, given by the first word of their block and their period."""
    order = np.lexsort((block, period))
    block, period = block[order], period[order]
    first = np.ones(len(block), bool)
    first[1:] = (np.diff(block) != size) | (np.diff(period) != 0)
    start = block[first]
    end = block[np.append(first[1:], True)[:len(block)]] + size  # of the part that comes again
    period = period[first]
    wide = end - start + 2 * size > (LEAST_EXPONENT - 1) * period
    start, end, period = start[wide], end[wide], period[wide]
    step = np.arange(size)
    for a in range(0, len(start), max(1, SLICE // size)):
        part = slice(a, a + max(1, SLICE // size))
        for side, at in (("left", start[part, None] - 1 - step), ("right", end[part, None] + step)):
            later = at + period[part, None]
            inside = (at >= 0) & (later < len(words))
            same = inside & (words[np.where(inside, at, 0)] == words[np.where(inside, later, 0)])
            more = np.where(same.all(1), size, (~same).argmax(1))
            if side == "left":
                start[part] -= more
            else:
                end[part] += more
    end += period
    long = end - start >= LEAST_EXPONENT * period
    return np.stack([start, end, period], 1)[long]


@in_parts
def _search(texts: pa.Array) -> pa.Array:
    data, at = utf8(texts)
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _SPACE[data]
    opens, closes = ~space, ~space
    opens[1:] &= space[:-1]
    closes[:-1] &= space[1:]
    inner = at[(at > 0) & (at < len(data))]
    opens[inner] = ~space[inner]
    closes[inner - 1] = ~space[inner - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(start, at)
    document = np.repeat(np.arange(len(texts)), np.diff(first))

    # One stream for all texts, each closed by a word that occurs once.
    stream = np.full(len(start) + len(texts), -1, np.int64)
    place = np.arange(len(start)) + document
    stream[place] = _numbered(data[~space[:-1]], end - start)
    closing = first[1:] + np.arange(len(texts))
    stream[closing] = -1 - np.arange(len(texts))
    opening = np.append(0, closing[:-1] + 1)

    begin, stop, period = periodic_runs(stream)
    owner = np.searchsorted(closing, begin)
    runs = pa.StructArray.from_arrays(
        [pa.array(begin - opening[owner]), pa.array(stop - begin), pa.array(period)],
        ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)

    edges = np.zeros(len(stream) + 1, np.int64)
    np.add.at(edges, begin + period, 1)
    np.add.at(edges, stop, -1)
    stays = np.cumsum(edges)[place] == 0
    collapsed = _joined(data, start[stays], end[stays], document[stays], at)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(offsets, runs), collapsed], ["runs", "collapsed"])


def _numbered(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each word, the same for equal words, from the letters of all words."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return pc.dictionary_encode(words).indices.to_numpy().astype(np.int64)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, document: np.ndarray,
            at: np.ndarray) -> pa.Array:
    """The given words of each text, joined by single spaces in place of what followed them."""
    data = np.append(data, np.uint8(0x20))
    last = np.ones(len(start), bool)
    last[:-1] = np.diff(document) > 0
    data[end[~last]] = 0x20
    edges = np.zeros(len(data) + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, np.where(last, end, end + 1), -1)
    taken = np.cumsum(edges[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(taken)])[at].astype(np.int64)
    return pa.LargeStringArray.from_buffers(
        len(at) - 1, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())
