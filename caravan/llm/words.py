"""Hashes of words and word shingles for whole Arrow batches of texts.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII case is ignored. The
work is done on the UTF-8 bytes of a batch at once, so there is no Python step per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE = 5
BLOCK = 1 << 20  # bytes hashed at once
PART = 1 << 22  # bytes of text turned into words at once

_WORD = np.zeros(256, bool)
_WORD[128:] = True
for _range in (b"09", b"AZ", b"az"):
    _WORD[_range[0]:_range[1] + 1] = True
_VALUE = np.random.Generator(np.random.PCG64(1)).integers(1, 2**63, 256, np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWER = _powers(_BASE, BLOCK + 1)
_INVERSE = _powers(pow(_BASE, -1, 2**64), BLOCK + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a batch of texts, and where each text starts (one entry more than texts).
    Null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def in_parts(work):
    """``work`` on text columns, done for a few megabytes of text at a time, which bounds the
    memory that its intermediate arrays take however large the texts of an Arrow batch are. What
    Arrow has freed goes back to the system, since the Python worker waits for further tasks."""
    def done(*columns: pa.Array) -> pa.Array:
        size = sum(pc.binary_length(c).fill_null(0).to_numpy() for c in columns)
        cuts = np.flatnonzero(np.diff(np.cumsum(size) // PART)) + 1
        cuts = [0, *cuts.tolist(), len(size)]
        out = pa.concat_arrays([work(*(c.slice(a, b - a) for c in columns))
                                for a, b in zip(cuts, cuts[1:])])
        pa.default_memory_pool().release_unused()
        return out

    return done


def in_parts_of_lists(text: str):
    """Like ``in_parts``, for a column of lists of structs whose field ``text`` is the text."""
    def of(work):
        def done(lists: pa.Array) -> pa.Array:
            ends = np.cumsum(pc.list_value_length(lists).to_numpy())
            size = np.append(0, np.cumsum(pc.binary_length(
                pc.struct_field(lists.flatten(), text)).fill_null(0).to_numpy()))
            cuts = np.flatnonzero(np.diff(size[ends] // PART)) + 1
            cuts = [0, *cuts.tolist(), len(lists)]
            out = pa.concat_arrays([work(lists.slice(a, b - a)) for a, b in zip(cuts, cuts[1:])])
            pa.default_memory_pool().release_unused()
            return out

        return done

    return of


class Words:
    """The hashed words of a batch: ``hashes``, the byte range of each word in its text, and
    ``first``, where each text's words start (one entry more than texts)."""

    def __init__(self, texts: pa.Array):
        data, at = utf8(texts)
        if not len(data):
            self.hashes = np.zeros(0, np.uint64)
            self.start = self.end = np.zeros(0, np.int64)
            self.first = np.zeros(len(at), np.int64)
            return
        word = _WORD[data]
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = at[(at > 0) & (at < len(data))]
        opens[inner] = word[inner]
        closes[inner - 1] = word[inner - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.hashes = _hash_ranges(data, start, end)
        self.first = np.searchsorted(start, at)
        text = np.repeat(at[:-1], np.diff(self.first))
        self.start, self.end = start - text, end - text

    def shingles(self, n: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``n`` consecutive words and where each text's shingles start. A text
        of fewer words has one shingle of all its words; a text without words has none."""
        counts = np.diff(self.first)
        total = len(self.hashes)
        rolled = np.zeros(total, np.uint64)
        for j in range(min(n, total)):
            rolled[:total - j] += self.hashes[j:] * _POWER[j + 1]
        inside = np.arange(total) - np.repeat(self.first[:-1], counts)
        keep = inside <= np.repeat(counts, counts) - n
        for i in np.flatnonzero((counts > 0) & (counts < n)):
            a, b = self.first[i], self.first[i + 1]
            rolled[a] = (self.hashes[a:b] * _POWER[1:b - a + 1]).sum(dtype=np.uint64)
            keep[a] = True
        sizes = np.where(counts < n, np.minimum(counts, 1), counts - n + 1)
        return mix(rolled[keep]), np.concatenate([[0], np.cumsum(sizes)])


def _hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        a = start[i]
        j = int(np.searchsorted(end, a + BLOCK, "right"))
        if j <= i:  # one word longer than a block
            out[i] = xxhash.xxh64_intdigest(data[a:end[i]].tobytes())
            i += 1
            continue
        b = end[j - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_VALUE[data[a:b]] * _POWER[:b - a], out=sums[1:])
        out[i:j] = (sums[end[i:j] - a] - sums[start[i:j] - a]) * _INVERSE[start[i:j] - a]
        i = j
    return mix(out)
