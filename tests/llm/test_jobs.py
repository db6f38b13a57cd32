"""Made-up rows against brute force and round trips."""

import os
import textwrap

import numpy as np
import pytest

from caravan.llm import queries
from caravan.llm.licences import TEMPLATES, find_licences
from caravan.llm.packing import best_two_fit, described, token_ids
from caravan.llm.topk import top_k
from caravan.llm.warc import read_warc, write_warc


def test_every_item_has_a_place_of_its_own():
    lengths = np.random.default_rng(3).integers(1, 101, 2000)
    bins, offsets = best_two_fit(lengths, 100)
    for number in range(bins.max() + 1):
        own = np.flatnonzero(bins == number)
        own = own[np.argsort(offsets[own])]
        assert (offsets[own] == np.cumsum(lengths[own]) - lengths[own]).all()
        assert lengths[own].sum() <= 100
    assert bins.max() + 1 <= lengths.sum() / 100 * 1.01 + 1


def test_payloads_survive_the_archive(spark, scratch):
    pages = [(1, "http://a b", "x WARC/1.1\r\n\r\n WARC/1. é"), (2, None, None), (3, "u", "same"),
             (4, "u", "same")]
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"),
               f"{scratch}/warc")
    got = [(r.record_type, bytes(r.payload).decode()) for r in
           read_warc(spark, f"{scratch}/warc").collect() if "response" in r.record_id]
    assert sorted(got) == sorted([("response", pages[0][2]), ("response", ""), ("revisit", ""),
                                  ("response", "same")])


def test_search_matches_brute_force(spark):
    rows = [(i, [i % 5 - 2, i % 3, 0]) for i in range(40)] + [(40, None), (41, [])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(df.where("id < 3"), df, 4).collect()}
    for q in range(3):
        scores = sorted((-sum(a * b for a, b in zip(rows[q][1], v)), i)
                        for i, v in rows if v is not None and i != q)
        assert [got[q, n + 1] for n in range(4)] == [(i, -s) for s, i in scores[:4]]


def test_licence_lines(spark):
    docs = spark.createDataFrame([(1, "prose\nReleased under the MIT License."), (2, None), (3, ""),
                                  (4, "no licence here at all")], "doc_id long, text string")
    assert [(r.doc_id, r.licence) for r in find_licences(docs).where("line > 0").collect()] == [(1, "MIT")]


def test_documents_without_near_duplicates_have_no_links(spark, scratch):
    docs = spark.createDataFrame([(1, "one text"), (2, "another"), (3, "One text."), (4, None)],
                                 "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = [tuple(r) for r in queries.near_duplicate_classes(spark, scratch).collect()]
    assert sorted(got) == [(1, 1, 1), (2, 2, 0), (3, 1, 1), (4, 4, 0)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("text", [
    "one <|endoftext|> two", "<|endoftext|><|endoftext|>\n x", "a" + " " * 1_000_000 + "b",
    "\n" * 1_000_000, " \n" * 20_000 + "é <|endoftext|", "it's 12 o'clock,\t\tor  later \n\n"])
def test_fast_token_ids_are_those_of_the_described_tokenizer(text):
    ranks = queries.token_ranks()
    assert token_ids(text, ranks) == described(ranks).encode(text, add_special_tokens=False).ids


def test_licences_across_lines_and_inside_documents(spark):
    """Documents made up around public licence texts."""
    full = "\n".join(textwrap.wrap(TEMPLATES["MIT"][-1], 70))
    texts = [f"MIT License\n\nCopyright (c) 2020 Some One\n\n{full}", f"{'word ' * 500}\n{full}\nmore",
             "Released under the MIT License. See LICENSE for details.",
             "prose\nReleased under\nthe MIT License.\nprose\nLicensed under CC BY 4.0.",
             "the software is under the usual conditions of the licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.licence) for r in find_licences(docs).collect())
    assert got == [(0, 5, "MIT"), (1, 2, "MIT"), (2, 1, "MIT"), (3, 2, "MIT"), (3, 5, "CC-BY-4.0")]


@pytest.fixture(scope="module")
def related_licences():
    """Documents made up around public licence notices, by the licence they should be told as."""
    gnu = ("This {} is free software; you can redistribute it and/or modify it under the terms of the "
           "GNU {}General Public License as published by the Free Software Foundation; either version "
           "{} of the License, or (at your option) any later version.")
    cc = "This work is licensed under a Creative Commons Attribution{} International License."
    three = TEMPLATES["BSD-3-Clause"][-1]
    third, warranty = three.index("3. Neither"), three.index("THIS SOFTWARE")
    return [("GPL-2.0", gnu.format("program", "", "2")), ("GPL-3.0", gnu.format("program", "", "3")),
            ("LGPL-2.1", gnu.format("library", "Lesser ", "2.1")),
            ("LGPL-3.0", gnu.format("library", "Lesser ", "3")),
            ("BSD-2-Clause", three[:third] + three[warranty:]), ("BSD-3-Clause", three),
            ("CC-BY-4.0", cc.format(" 4.0")), ("CC-BY-SA-4.0", cc.format("-ShareAlike 4.0")),
            ("CC-BY-NC-4.0", cc.format("-NonCommercial 4.0")), (None, cc.format(" 2.5")),
            ("CC-BY-3.0", "Licensed under CC BY 3.0."), (None, "Licensed under CC BY-NC-SA 4.0.")]


def test_related_licences_are_told_apart(spark, related_licences):
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(related_licences)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.licence) for r in find_licences(docs).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(related_licences) if name}
