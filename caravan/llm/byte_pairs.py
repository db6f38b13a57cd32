"""Byte-level BPE: texts to token ids and back, with built-in functions alone.

A word is held as text in which every character stands for a token: the character after its id. At
first it has a token for each byte; then merges replace pairs of tokens, lowest rank first.
"""

from __future__ import annotations

import base64
import functools
import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern of the rank files, with Unicode white space.
PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FREQUENT = 1 << 16  # words whose tokens are looked up
FREQUENT_CHARS = 32  # the longest of them
TASKS = 16  # that find their tokens
BUCKETS = 1 << 15


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a file of ranks, one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _letter(token: int) -> str:
    return chr(token + 1)


def encode(docs: DataFrame, ranks: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with the array ``ids``: the ids of each text's tokens by the ranks in the file
    ``ranks``. Null and empty texts have none; repeated rows get the same ids.

    Each match of the split pattern is a word and is encoded separately. The words are counted over
    all texts first, and the tokens of the most frequent 65,536 of at most 32 characters, found
    once, go to every task; any other word is encoded where it occurs. Letters that the JVM's
    Unicode tables don't know yet split like symbols.
    """
    merge = _merging(ranks)
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PATTERN), F.lit(0))
    frequent = (docs.select(F.explode(words).alias("word")).groupBy("word").count()
                .where(F.length("word") <= FREQUENT_CHARS)
                .orderBy(F.desc("count"), "word").limit(FREQUENT).repartition(TASKS))
    known = _lookup(dict(frequent.select("word", merge(F.col("word")).alias("tokens")).collect()))
    tokens = F.array_join(F.transform(words, lambda w: F.coalesce(known(w), merge(w))), "")
    return docs.withColumn(ids, F.transform(_letters(tokens), lambda c: F.ascii(c) - 1))


def decode(ids: Column | str, ranks: str) -> Column:
    """The bytes of an array of token ids, the tokens' pieces one after another; null for null."""
    pieces = {rank: token.decode("latin-1") for token, rank in read_ranks(ranks).items()}
    table = _literal([pieces.get(i) for i in range(max(pieces) + 1)], "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""), "ISO-8859-1")


def _letters(tokens: Column) -> Column:
    return F.filter(F.split(tokens, ""), lambda letter: letter != "")


def _merging(path: str):
    """A function of a word column that gives the word's tokens."""
    ranks = read_ranks(path)
    merges = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            left, right = ranks.get(token[:i]), ranks.get(token[i:])
            if left is not None and right is not None:
                pair = _letter(left) + _letter(right)
                merges[pair] = _letter(rank) + pair
    merged = _lookup(merges)
    single = bytes(range(256)).decode("latin-1")
    tokens = "".join(_letter(ranks[bytes([b])]) for b in range(256))

    def lowest(parts: Column) -> Column:
        """The merge of the lowest rank among neighbours, as the new token and the pair."""
        return F.array_min(F.zip_with(parts, F.slice(parts, 2, F.size(parts)),
                                      lambda left, right: merged(F.concat(left, right))))

    def step(word: Column) -> Column:
        merge = F.transform(F.array(F.split(word["tokens"], "")), lowest)
        return F.transform(merge, lambda m: F.struct(
            F.when(m.isNull(), word["tokens"]).otherwise(
                F.replace(word["tokens"], F.substring(m, 2, 2), F.substring(m, 1, 1)))
            .alias("tokens"), m.isNull().alias("done")))[0]

    def merge(word: Column) -> Column:
        start = F.struct(F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), single, tokens)
                         .alias("tokens"), F.lit(False).alias("done"))
        return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), start,
                           lambda word, _: F.when(word["done"], word).otherwise(step(word)),
                           lambda word: word["tokens"])

    return merge


def _lookup(entries: dict[str, str]):
    """A function of a text column that gives the entry for it, or null. The entries are a literal,
    dealt into small maps by a checksum of the key, since a map is searched from its start."""
    maps: list[dict[str, str]] = [{} for _ in range(BUCKETS)]
    for key, value in entries.items():
        maps[zlib.crc32(key.encode()) % BUCKETS][key] = value
    table = _literal(maps, "array<map<string,string>>")
    return lambda key: F.try_element_at(
        F.get(table, (F.crc32(key.cast("binary")) % BUCKETS).cast("int")), key)


def _literal(value: list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), kind)
