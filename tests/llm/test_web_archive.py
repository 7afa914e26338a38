import glob
import hashlib
import random

import pytest

from tessera.llm import web_archive

# Made-up pages: equal ones above and below the size that is stored once.
LONG, SHORT = "<p>é " + "long " * 40, "<p>short"
PAGES = [(7, "http://a.example/x y", LONG), (3, None, LONG), (9, "http://b.example/", LONG), (4, "", SHORT), (5, "u\r\nWARC-Type: x", SHORT),
         (6, None, None), (8, None, ""), (10, "http://c.example/", "\r\n\r\nWARC/1.1\r\n" * 9)]


def test_archives_give_back_every_page(spark, tmp_folder):
    import zstandard

    made = random.Random(9)
    big = [(100 + i, None, "".join(chr(made.randrange(32, 900)) for _ in range(6000))) for i in range(30)]
    pages = spark.createDataFrame([(*p, 1) for p in PAGES + big], "page_id long, url string, html string, digest int").repartition(3)
    web_archive.write_archive(pages, f"{tmp_folder}/warc", frame_bytes=20_000, bundle_bytes=60_000)
    index = web_archive.archive_index(spark, f"{tmp_folder}/warc")
    rows = {r["page_id"]: r for r in index.collect()}
    assert len(rows) == len(PAGES + big)
    for page, _, html in PAGES + big:
        payload = (html or "").encode()
        revisit = html == LONG and page != 3
        assert rows[page][1:6] == ("revisit" if revisit else "response", 3 if revisit else None, len(payload),
                                   hashlib.sha256(payload).hexdigest(), True)
    files = glob.glob(f"{tmp_folder}/warc/part-*")
    assert len(files) > 3
    for file in files:
        data = open(file, "rb").read()
        if data:
            # Any Zstandard reader takes a bundle as one stream.
            whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
            assert whole.startswith(b"WARC/1.1\r\n") and len(web_archive.frame_places(data)) >= 1
    wanted = index.filter("page_id IN (3, 10, 105, 120)")
    got = {r["page_id"]: bytes(r["payload"]).decode() for r in web_archive.fetch_payloads(spark, f"{tmp_folder}/warc", wanted).collect()}
    assert got == {p: h for p, _, h in PAGES + big if p in (3, 10, 105, 120)}


def test_repeated_and_missing_ids_lose_no_payload(spark, tmp_folder):
    # Made-up pages: id 5 has a page of its own and copies of two others.
    other, own, lone = "<p>other " * 30, "<p>own " * 30, "<p>lone " * 30
    rows = [(1, LONG), (2, other), (5, LONG), (5, other), (5, own), (None, LONG), (None, lone), (None, lone)]
    pages = spark.createDataFrame([(page, None, html) for page, html in rows], "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{tmp_folder}/odd")
    index = web_archive.archive_index(spark, f"{tmp_folder}/odd")
    refers = {LONG: 1, other: 2}
    wanted = [(page, refers[html] if html in refers and page != refers[html] else None, hashlib.sha256(html.encode()).hexdigest())
              for page, html in rows]
    assert sorted(map(str, wanted)) == sorted(str((r["page_id"], r["refers_to"], r["payload_digest"])) for r in index.collect())
    stored = web_archive.fetch_payloads(spark, f"{tmp_folder}/odd", index.filter("record_type = 'response'"))
    assert {bytes(r["payload"]).decode() for r in stored.collect()} == {html for _, html in rows}


def test_no_pages_and_damaged_bundles(spark, tmp_folder):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archive(none, f"{tmp_folder}/none")
    assert web_archive.archive_index(spark, f"{tmp_folder}/none").collect() == []
    with pytest.raises(ValueError, match="seek table"):
        web_archive.frame_places(b"not a bundle at all")
