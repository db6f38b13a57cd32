"""The capture report against the payloads themselves. The pages are made up."""

import base64
import hashlib

from caravan.llm import queries
from caravan.llm.warc import SAME_PAYLOAD, read_warc, transactions, write_warc


def test_every_page_comes_back_with_its_payload(spark, scratch):
    marks = "WARC/1.1\r\n\r\nWARC/1."
    pages = [(1, "http://x/WARC/1.html", "one"), (2, "http://x/?WARC/1.1", marks), (3, None, None),
             (4, "WARC/1.WARC/1.", f"é {marks} é"), (5, "http://y", "one"), (6, "http://z", ""),
             (7, "a\r\nWARC-Type: request", "one"), (8, "http://x/WARC/1.", "x" * 300_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{scratch}/pages.parquet")
    payloads = {i: (html or "").encode() for i, _, html in pages}
    latest = {payload: i for i, payload in sorted(payloads.items())}
    expected = {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                    "response" if latest[p] == i else "revisit", None if latest[p] == i else latest[p])
                for i, p in payloads.items()}
    found = queries.page_captures(spark, scratch).collect()
    assert len(found) == len(pages)
    assert {r.page_id: tuple(r)[1:5] for r in found} == expected


def test_revisits_say_why_and_captures_are_whole(spark, scratch):
    pages = spark.createDataFrame([(1, "u/WARC/1.", "same"), (2, "u", "same")],
                                  "page_id long, url string, html string")
    write_warc(pages, f"{scratch}/warc")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/warc", wholetext=True).collect())
    assert text.count(f"WARC-Profile: {SAME_PAYLOAD}") == 1
    captures = transactions(read_warc(spark, f"{scratch}/warc")).collect()
    assert len(captures) == 2 and all(c.request and c.metadata for c in captures)
    assert {bytes(c.response.payload) for c in captures} == {b"same", b""}
