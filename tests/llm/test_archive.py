import hashlib

from hortiflow.llm import archive

BODIES = [None, "", "short", "short", "<p>é</p>" * 40, "<p>é</p>" * 40, "<p>é</p>" * 40, "x" * 200_000]


def test_records_come_back_whole(spark, tmp_path):
    pages = [(k, f"http://a.example/{k}\r\n" if k else None, b) for k, b in enumerate(BODIES)] + [(4, "again", BODIES[4]), (None, "none", BODIES[7])]
    table = spark.createDataFrame([(*p, "x") for p in reversed(pages)], "page_id bigint, url string, html string, digest string")
    folder = f"file://{tmp_path}/archive"
    archive.write_archive(table, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == len({b or "" for b in BODIES})
    records = archive.read_archive(spark, folder)
    for r in records.collect():
        own = bytes(r["record"])
        head, http, body = own.split(b"\r\n\r\n", 2)
        length = int(head.rpartition(b"Content-Length: ")[2])
        assert len(own) == len(head) + 4 + length + 4 and own.endswith(b"\r\n\r\n")
        assert (bytes(r["payload"]) == body[:-4]) == (b"Type: response\r\n" in head or not r["payload"])
    parsed = archive.parse_records(records).collect()
    assert len(parsed) == len(pages)
    found = {}
    for r in parsed:
        found.setdefault(r["page_id"], []).append((r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]))
    for page, body in enumerate(BODIES):
        data = (body or "").encode()
        first = BODIES.index(body)
        expected = ("revisit", first) if len(data) >= 100 and first < page else ("response", None)
        assert (len(data), hashlib.sha256(data).hexdigest(), *expected) in found[page]
    assert sorted(x[2] for x in found[4]) == ["response", "revisit"] and found[None][0][2:] == ("revisit", 7)


def test_no_pages(spark, tmp_path):
    archive.write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{tmp_path}/none")
    assert archive.parse_records(archive.read_archive(spark, f"{tmp_path}/none")).collect() == []
