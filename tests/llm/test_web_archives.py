import base64
import hashlib
import io
import zipfile

from pyspark.sql import functions as F

from terrastat.llm.web_archives import StoredArchive, pack_archive, read_archives, write_archives

#: Made up for the tests.
PAGES = [
    (1, "http://a.example/1", "<p>same</p>"),
    (2, "http://a.example/2\r\nX: y", "<p>same</p>"),
    (3, None, ""),
    (4, "http://a.example/4", None),
    (5, "http://b.example/", "<p>é日\r\n\r\n</p>" * 40_000),
    (None, None, "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
]


def test_records_come_back_with_digests_and_references(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("size", F.lit("clash"))
    write_archives(pages, f"{scratch}/a", archive_bytes=100)
    rows = read_archives(spark, f"{scratch}/a").collect()
    got = sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)
    refers = {1: 2, 3: 4}
    want = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        sha1 = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page_id or 0, len(data), sha1, "revisit" if page_id in refers else "response", refers.get(page_id)))
    assert got == sorted(want, key=lambda r: r[:2])


def test_short_payloads_can_be_kept_whole(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/a", min_revisit_bytes=5)
    assert {r.page_id for r in read_archives(spark, f"{scratch}/a").collect() if r.refers_to} == {1}


def test_an_empty_table_has_no_records(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/a")
    assert read_archives(spark, f"{scratch}/a").count() == 0


def test_archives_are_plain_zip_files_with_either_directory():
    data = pack_archive([("k", b"record")])
    assert zipfile.ZipFile(io.BytesIO(data)).testzip() is None
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(70_000):  # more members than the short directory can count
            archive.writestr(f"m{i}", str(i))
        with archive.open("wide", "w", force_zip64=True) as member:
            member.write(b"wide member")
    data = out.getvalue()
    found = StoredArchive(lambda start, length: data[start : start + length], len(data))
    assert len(found.members) == 70_001
    assert found.open("m69999")(0, 99) == b"69999"
    assert found.open("wide")(5, 3) == b"mem"
