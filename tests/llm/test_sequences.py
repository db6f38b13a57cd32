"""Runs of words, byte-level BPE and conversation repair against brute force. All rows are made up."""

import functools
import os

import numpy as np
import pytest
import tiktoken

from caravan.llm import byte_pairs, conversations, repetitions

SCHEMA = "doc_id long, text string, runs string, ids string, word string"


def brute_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end, q) for (start, end), q in found.items())


def test_runs_of_random_words_match_brute_force():
    random = np.random.default_rng(5)
    for case in range(600):
        phrase = random.integers(0, 3, random.integers(1, 15))
        words = np.concatenate([random.integers(0, 4, random.integers(0, 30)),
                                np.tile(phrase, 8)[:random.integers(0, 8 * len(phrase) + 1)],
                                random.integers(0, 1 + case % 4, random.integers(0, 30))])
        found = zip(*(column.tolist() for column in repetitions.periodic_runs(words)))
        assert list(found) == brute_runs(words.tolist())


def test_runs_of_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(9000)) + " very, very" * 5000
    texts = [None, "", " \t\n", "a  a a\ta a\na a b", "A a A a A a", "é x y " * 4, long, long]
    docs = spark.createDataFrame([(i, t, "r", "i", "w") for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed)
             for r in repetitions.find_runs(docs).collect()}
    assert found[0] == found[1] == found[2] == ([], "")
    assert found[3] == ([(0, 7, 1)], "a b")
    assert found[4] == ([], "A a A a A a")
    assert found[5] == ([(0, 8, 2)], "é x y")
    assert found[6] == found[7] == ([(9000, 10000, 2)], long[:long.index(" very") + 11])
    assert repetitions.find_runs(docs.where("false")).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_token_ids_are_those_of_the_fast_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    expected = tiktoken.Encoding("ranks", pat_str=byte_pairs.PATTERN.removeprefix("(?U)"),
                                 mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    random = np.random.default_rng(6)
    letters = ["ab", "aeiourst", "0123456789", "ab\n ", "éèñçабвгде", "日本語東京", "-=_*#/.", "\t\n  "]
    texts = [None, "", "it's  12 o'clock\n\n ", " " * 3000 + "x", "\u0000\u0001", "<|endoftext|>",
             "👨‍👩‍👧 🏳️", "word " * 20_000]
    texts += ["".join(random.choice(list(letters[i % 8]), random.integers(1, 50))) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "r", "i", "w") for i, t in enumerate(texts)], SCHEMA)
    found = byte_pairs.encode(docs, path).withColumn("back", byte_pairs.decode("ids", path))
    for row in found.collect():
        text = texts[row.doc_id] or ""
        assert row.ids == expected.encode_ordinary(text)
        assert bytes(row.back).decode() == text


def cheapest(turns):
    """The least cost and edits by trying all of them."""
    @functools.cache
    def rest(i, state, inserted):
        follow = conversations.NEXT[state]
        ways = [(0, "")] if i == len(turns) and state in (0, 3) else []

        def way(cost, letter, *then):
            more = rest(*then)
            ways.append((cost + more[0], letter + more[1]))

        if i < len(turns):
            initial, fault = turns[i]
            way(2, "D", i + 1, state, 0)
            if fault in "t.":
                way(1 + 5 * (fault == "t"), "R", i + 1, follow, 0)
                if {"u": 2, "a": 3}.get(initial) == follow:
                    way(5 * (fault == "t"), "K", i + 1, follow, 0)
                if (initial, state) == ("s", 0):
                    way(5 * (fault == "t"), "K", i + 1, 1, 0)
        if inserted < 2:
            way(5, "I", i, follow, inserted + 1)
        return min(ways, default=(10**9, ""))

    return rest(0, 0, 0)


def test_cheapest_edits_match_brute_force_however_a_conversation_is_cut():
    random = np.random.default_rng(7)
    for _ in range(2000):
        turns = [(str(random.choice(list("suauax"))), str(random.choice(list("..bdt."))))
                 for _ in range(random.integers(1, 9))]
        size, parts = random.integers(1, 5), []
        for start in range(0, len(turns), size):
            initials, faults = ("".join(t) for t in zip(*turns[start:start + size]))
            parts.append({"id": 1, "number": start, "initials": initials,
                          "weights": conversations.weights(initials, faults)})
        best = conversations.best_way(parts)
        assert (sum(p["cost"] for p in best), "".join(p["edits"] for p in best[::-1])) == cheapest(
            tuple(turns))


def test_repaired_conversations(spark):
    schema = "conv_id long, turn long, role string, text string, id string, number string"
    long = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3000)]
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."),
            (1, 2, "assistant", "Hello."), (2, None, None, None), (3, 5, "user", "Why?"),
            (3, 6, "user", "Because."), (4, 1, "assistant", "Cut off"), *long,
            (None, 0, "user", "Who?"), (None, 1, "assistant", "Me.")]
    made_up = spark.createDataFrame([(*r, "x", "y") for r in rows], schema)
    parts = conversations.repair(made_up)
    found = {r.conv_id: (r.cost, r.audit, r.duplicate, r.illegal) for r in
             conversations.summary(parts).collect()}
    assert found == {1: (2, "KKDK", 1, 1), 2: (2, "D", 0, 0), 3: (1, "KR", 0, 1), 4: (2, "D", 0, 0),
                     9: (0, "K" * 3000, 0, 0), None: (0, "KK", 0, 0)}
    assert parts.where("conv_id = 9").count() > 1
    (third,) = parts.where("conv_id = 3").collect()
    assert [tuple(t) for t in third.turns] == [("user", "Why?"), ("assistant", "Because.")]
    assert conversations.summary(conversations.repair(made_up.where("false"))).count() == 0
