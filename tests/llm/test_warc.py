import base64
import hashlib
import io
import zipfile

from forgeline.llm import warc

SCHEMA = "page_id long, url string, html string, revisit string"


def expected(rows):
    best = {}
    for page_id, _, html, *_ in rows:
        best[html or ""] = max(best.get(html or "", -1), page_id)
    return {
        i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
            *(("response", None) if best[h or ""] == i else ("revisit", best[h or ""])))
        for i, _, h, *_ in rows
    }


def test_round_trip_with_small_packages_and_ranges(spark, scratch_dir):
    texts = [None, "", "<p>é</p>\r\n\r\n", "same", "same", "x" * 300_000] + [f"page {i % 70}" * 50 for i in range(200)]
    rows = [(i, [None, f"http://a.example/{i} ü\r\nX: y"][i % 2], t, "clash") for i, t in enumerate(texts)]
    found = warc.read_packages(warc.archive_pages(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch_dir)).collect()
    want = expected(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == want[r.page_id]
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == (texts[r.page_id] or "").encode()


def test_repeated_rows_null_ids_and_no_pages(spark, scratch_dir):
    rows = [(1, "u", "a", None), (1, "u", "a", None), (None, None, "b", None)]
    found = warc.read_packages(warc.archive_pages(spark.createDataFrame(rows, SCHEMA), scratch_dir)).collect()
    assert sorted((str(r.page_id), r.record_type) for r in found) == [("1", "response"), ("1", "revisit"), ("None", "response")]
    assert warc.read_packages(warc.archive_pages(spark.createDataFrame([], SCHEMA), scratch_dir)).count() == 0


def test_zip64_directory_and_compressed_members(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        package.writestr("a", b"1" * 500)
        package.writestr("packed", b"2" * 500, compress_type=zipfile.ZIP_DEFLATED)
        package.writestr("b", b"3" * 70)
    members = warc.stored_members(data, len(data.getvalue()))
    assert {n: data.getvalue()[s : s + k] for n, (s, k) in members.items()} == {"a": b"1" * 500, "b": b"3" * 70}


def test_query_covers_all_pages(spark, medium_dir):
    pages = [(r.page_id, None, r.html) for r in spark.read.parquet(f"{medium_dir}/pages.parquet").collect()]
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.page_archive_round_trip(spark, medium_dir).collect()}
    assert found == expected(pages)
