import hashlib

import pytest

from blotter.llm import warc


def fake(n):
    """A payload that looks like a record itself."""
    body = "z" * n
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {n}\r\n\r\n{body}\r\n\r\n"


def pages():
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}</p>" + "é" * (i % 90)) for i in range(300)]
    rows += [(400 + i, None, fake(10 * i) * (i % 4) + "WARC/1.0 and WARC/1." + fake(3)) for i in range(60)]
    rows += [(500, "u", None), (501, "u\r\nX: y", ""), (502, "u", "s" * 999), (503, "u", "s" * 999), (504, "u", "\r\n\r\n" * 50)]
    rows += [(600 + i, "u", "same" * 250) for i in range(20)] + [(700, "u", fake(2000)), (701, "u", fake(2000)), (800, "u", fake(40) * 800)]
    return rows


def expected(rows):
    last = {}
    for page_id, _, html in rows:
        last[html] = max(last.get(html, page_id), page_id)
    found = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 1000 and last[html] != page_id
        found[page_id] = (len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None)
    return found


@pytest.mark.parametrize("split", ["128m", "3k"])
def test_pages_come_back_whatever_they_hold(spark, scratch, split):
    rows = pages()
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string").repartition(2).write.parquet(f"{scratch}/pages.parquet")
    try:
        for key in before:
            spark.conf.set(key, split)
        found = warc.archive_round_trip(spark, scratch).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert {row.page_id: tuple(row)[1:] for row in found} == expected(rows)
    assert len(found) == len(rows)


def test_headers_and_payload(spark, scratch):
    warc.write_archive(spark.createDataFrame([(1, "http://a.example/ü", "<p>é</p>")], "page_id long, url string, html string"), scratch)
    (row,) = warc.read_archive(spark, scratch).collect()
    assert row.headers["warc-target-uri"] == "http://a.example/ü"
    assert bytes(row.payload).decode() == "<p>é</p>"


def test_no_pages(spark, scratch):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert warc.archive_round_trip(spark, scratch).collect() == []
