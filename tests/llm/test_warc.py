"""WARC archives: exact round trip, copies as revisits, partial reads."""

import base64
import hashlib

from isospark.llm import warc


def test_round_trip_with_copies_and_odd_rows(spark):
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n", "x" * 300_000, "same", "same", "same", "\u0000 ok"]
    rows = [(i, f"http://a.org/{i} b\r\nX: y", h, i) for i, h in enumerate(html)] + [(6, None, "same", 0), (None, "u", "same", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    index, folder = warc.write_archives(pages)
    assert index.count() == len(rows)
    out = warc.read_records(index, folder).collect()
    largest = {}
    for i, _, h, _ in rows:
        largest[h or ""] = max(largest.get(h or "", -1), -1 if i is None else i)
    expected = []
    for i, _, h, _ in rows:
        data, first = (h or "").encode(), largest[h or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None, data) if i == first else ("revisit", first, None)
        expected.append((i, len(data), digest, *kind))
    got = [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"],
            None if r["payload"] is None else bytes(r["payload"])) for r in out]
    assert sorted(got, key=repr) == sorted(expected, key=repr)

    some = warc.read_records(index.where("page_id in (3, 7)"), folder).collect()
    assert {bytes(r["payload"]).decode() for r in some} == {html[3], html[7]}


def test_empty_table(spark):
    index, folder = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert warc.read_records(index, folder).collect() == []
