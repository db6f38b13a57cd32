import re

import pytest

from caravan.llm.exact_dedup import drop_duplicates, duplicate_groups
from caravan.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from caravan.llm.passages import repeated_passages

SCHEMA = "doc_id long, text string, kept string, id string"


def prose(seed, words=80):
    """Made-up words, different for every seed."""
    return " ".join(f"w{seed}x{i * i % 97}y{i}" for i in range(words))


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made up for the test: nulls, empty and long texts, repeated rows, clashing column names."""
    long = prose(9, 30_000)
    rows = [(5, "a  b\tc"), (3, "a b c"), (7, "a b\n\nc"), (8, None), (9, ""), (None, "a b c"),
            (20, long), (21, long + " "), (22, long), (30, prose(1)), (30, prose(1)),
            (31, prose(1) + " end"), (32, prose(2))]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_exact_groups_keep_the_smallest_id(odd_docs):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in duplicate_groups(odd_docs).collect()}
    assert got == {3: (3, 3), 5: (3, 3), 7: (3, 3), 8: (8, 2), 9: (8, 2), 20: (20, 2), 22: (20, 2)}
    left = drop_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 3, 8, 20, 21, 30, 30, 31, 32]


def test_empty_tables(odd_docs):
    none = odd_docs.where("false")
    for job in (duplicate_groups, near_duplicate_classes, repeated_passages):
        assert job(none).count() == 0


def test_near_duplicates_of_odd_rows(odd_docs):
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(odd_docs).collect()}
    assert got == {3: 3, 5: 3, 7: 3, 20: 20, 21: 20, 22: 20, 30: 30, 31: 30}
    left = sorted(r.doc_id or 0 for r in drop_near_duplicates(odd_docs).collect())
    assert left == [0, 3, 8, 9, 20, 30, 30, 32]


def test_near_duplicate_classes_match_brute_force(spark):
    """Copies with one to four changed words of made-up texts: classes equal the components of
    all pairs with a Jaccard similarity of 0.8."""
    texts = {}
    for family in range(12):
        base = prose(100 + family, 120).split()
        for copy in range(6):
            words = list(base)
            for change in range(copy):
                words[(17 * change + 29 * copy) % 120] = f"changed{family}c{copy}n{change}"
            texts[family * 10 + copy] = " ".join(words)
    sets = {i: shingles(t) for i, t in texts.items()}
    parent = {i: i for i in texts}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in texts:
        for b in texts:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    expected = {i: root(i) for i in texts if any(root(j) == root(i) for j in texts if j != i)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert all(r.links >= 1 for r in found)


def test_links_are_found_and_counted_among_many_alike_texts(spark):
    """Made-up texts that share a template without being near duplicates, among them pairs that
    are, and a group of near copies in which every two are linked."""
    template = prose(300, 270)
    texts = {i: f"{template} {prose(1000 + i // 2 if i < 40 else 2000 + i, 80)} {prose(5000 + i, 20)}"
             for i in range(700)}
    texts |= {i: f"{prose(400, 300)} {prose(i, 3)}" for i in range(1000, 1600)}
    sets = {i: shingles(t) for i, t in texts.items()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.class_id, r.links) for r in near_duplicate_classes(docs).collect()}
    assert len(sets[50] & sets[51]) < 0.8 * len(sets[50] | sets[51])
    assert found == ({i: (i - i % 2, 1) for i in range(40)}
                     | {i: (1000, 599) for i in range(1000, 1600)})


def test_passages_of_fifty_words_are_found_and_shorter_ones_not(spark):
    """Made-up documents around a passage of 55 words, and others around one of 30 words."""
    shared, short = prose(50, 55), prose(60, 30)
    texts = {i: f"{prose(i)} {shared} {prose(i + 200)}" for i in range(5)}
    texts |= {i: f"{prose(i)} {short} {prose(i + 200)}" for i in range(10, 15)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == set(range(5))
    for r in found:
        passage = texts[r.doc_id].encode()[r.start:r.end].decode()
        assert len(passage.split()) >= 50 and shingles(passage) & shingles(shared)


def test_short_passages_with_a_changed_word_are_found(spark):
    """Made-up pairs of documents around a passage of 60 words, changed in the middle."""
    texts = {}
    for pair in range(60):
        words = prose(3000 + pair, 60).split()
        for copy in range(2):
            words[30] = f"changed{pair}in{copy}"
            texts[2 * pair + copy] = f"{prose(2 * pair + copy)} {' '.join(words)} {prose(900 + 2 * pair + copy)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id for r in repeated_passages(docs).collect()} == set(texts)


def test_passages_around_a_frequent_phrase_are_found(spark):
    """Made-up documents that share 40 words, of which pairs share the 20 words after them too."""
    phrase = prose(70, 40)
    texts = {i: f"{prose(i)} {phrase} {prose(4000 + i)}" for i in range(300)}
    for i in range(100, 140):
        texts[i] = f"{prose(i)} {phrase} {prose(7000 + i // 2, 20)} {prose(4000 + i)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.other_id) for r in repeated_passages(docs).collect()}
    assert found == {(i, i ^ 1) for i in range(100, 140)}


def test_documents_linked_by_different_passages_are_one_class(spark):
    """Made-up documents around a frequent phrase of 40 words. The 20 words before it are shared with
    one neighbour, the 20 after it with the other, so that links form a chain."""
    phrase = prose(70, 40)
    texts = {i: f"{prose(i)} {phrase} {prose(4000 + i)}" for i in range(200)}
    for i in range(100, 140):
        texts[i] = (f"{prose(i)} {prose(7000 + i // 2, 20)} {phrase} {prose(8000 + (i + 1) // 2, 20)} "
                    f"{prose(4000 + i)}")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 100 for i in range(100, 140)}
    assert all(abs(r.doc_id - r.other_id) == 1 for r in found)


def test_repetition_inside_one_text_is_no_shared_passage(spark):
    docs = spark.createDataFrame([(1, "again and " * 200), (2, prose(3)), (3, "é" * 5000)],
                                 "doc_id long, text string")
    assert repeated_passages(docs).count() == 0
