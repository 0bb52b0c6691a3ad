"""Archives hold every page, and nothing inside a page is taken for a record."""

import hashlib

from paddock.llm.warc import page_records, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, type string"


def archived(spark, rows, path):
    write_archives(spark.createDataFrame(rows, SCHEMA), path)
    return {r["page_id"]: r for r in page_records(read_archives(spark, path)).collect()}


def test_magic_in_payloads_and_small_splits(spark, workdir):
    # Made-up pages that hold whole records, cut records and lone magics.
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(1, "http://a/", f"é{fake}{fake}end", None), (2, "http://a/\r\nX: y", "WARC/1.0\r\n" * 300, None),
            (3, None, None, None), (4, "http://b/", "", None), (5, "http://b/", fake, None),
            (6, "http://b/", "x" * 5000 + fake + "WARC/1.0\r\nContent-Length: 99999\r\n\r\n", None)]
    rows += [(i, "http://c/", f"page {i} " * 50, None) for i in range(10, 60)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        found = archived(spark, rows, f"{workdir}/warc")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert set(found) == {row[0] for row in rows}
    for page_id, url, html, _ in rows:
        payload = (html or "").encode()
        assert found[page_id]["payload_bytes"] == len(payload)
        assert found[page_id]["payload_digest"] == hashlib.sha1(payload).hexdigest()
        assert found[page_id]["record_type"] == "response"
    assert found[2]["url"] == "http://a/%0D%0AX: y"


def test_equal_payloads_are_stored_once(spark, workdir):
    large, small = "b" * 1000, "s" * 999
    rows = [(1, "u", large, None), (7, "v", large, None), (3, "w", large, None), (4, "u", small, None), (5, "u", small, None)]
    found = archived(spark, rows, f"{workdir}/warc")
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("revisit", 7), 7: ("response", None), 3: ("revisit", 7), 4: ("response", None), 5: ("response", None)}
    assert {r["payload_bytes"] for i, r in found.items() if i in (1, 3, 7)} == {1000}


def test_no_pages(spark, workdir):
    assert archived(spark, [], f"{workdir}/warc") == {}


def test_splits_that_change_between_reads(spark, workdir):
    rows = [(i, "http://c/", f"page {i} " * 50, None) for i in range(200)]
    write_archives(spark.createDataFrame(rows, SCHEMA).coalesce(1), f"{workdir}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        records = read_archives(spark, f"{workdir}/warc")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "11000")
        assert {r["page_id"] for r in page_records(records).collect()} == set(range(200))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
