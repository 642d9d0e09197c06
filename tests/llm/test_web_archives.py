"""Archives give back what was written, also through other gzip readers."""

import base64
import glob
import gzip
import hashlib

import pytest

from basketlens.llm import web_archives as warc
from basketlens.session import Staging


def expected(pages: list[tuple]) -> list[tuple]:
    stored: dict = {}
    for page_id, html in pages:
        stored.setdefault(html or "", []).append(page_id)
    rows = []
    for page_id, html in pages:
        data, same = (html or "").encode(), stored[html or ""]
        best = max((i for i in same if i is not None), default=None)
        again = len(same) > 1 and best is not None and page_id != best
        rows.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response", best if again else None))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sample_pages(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    pages = [tuple(r) for r in spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "html").collect()]
    assert sorted((tuple(r) for r in warc.archived_pages(spark, data_dir).collect()), key=repr) == expected(pages)


def test_round_trip(spark):
    odd = ["", None, "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "a\nb\r\n\r\nc\r", "\n\n\n", "é\x00\x85 ß", "x" * 3_000_000, "same", "same", "same", "\r\n\r\n"]
    pages = [(i, f"http://a.example/{i}\n?q= é", text, "x") for i, text in enumerate(odd)] + [(None, None, "same", "x"), (None, None, "lonely", "x"), (9, "u", "same", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3)
    with Staging(spark, "test") as staging:
        streams, archives = staging.path("streams"), staging.path("archives")
        warc.write_archives(warc.page_records(table), streams)
        index = warc.make_seekable(spark, streams, archives)
        got = warc.read_archives(index, archives).collect()
        payloads = {r.record_id: bytes(r.payload) for r in got if r.payload is not None}
        assert sorted(bytes(r.payload if r.payload is not None else payloads[r.refers_to]) for r in got) == sorted((p[2] or "").encode() for p in pages)
        assert {r.url for r in got} == {p[1] and p[1].replace("\n", "%0A") for p in pages}
        assert sum(r.record_type == "revisit" for r in got) == 4  # an empty page and three copies
        local = archives.removeprefix("file:")
        for path in glob.glob(f"{local}/*.warc.gz"):
            raw = open(path, "rb").read()
            own = sorted((r.offset, r.size) for r in index.collect() if path.endswith(r.archive))
            records = [gzip.decompress(raw[offset : offset + size]) for offset, size in own]
            assert sum(size for _, size in own) == len(raw) and gzip.decompress(raw) == b"".join(records)
        # A folder of seekable archives can be rewritten in turn.
        again = warc.make_seekable(spark, f"{archives}/*.warc.gz", staging.path("again"))
        assert again.count() == len(pages)


def test_cut_records():
    records = [b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(b), b) for b in (b"", b"\r\n\r\n", b"abc" * 50)]
    whole = b"".join(records)
    for size in (1, 7, 1000):
        assert list(warc.cut_records(whole[i : i + size] for i in range(0, len(whole), size))) == records
    with pytest.raises(ValueError):
        list(warc.cut_records([whole[:-9]]))


def test_no_pages(spark):
    with Staging(spark, "test") as staging:
        streams, archives = staging.path("streams"), staging.path("archives")
        warc.write_archives(warc.page_records(spark.createDataFrame([], "page_id long, url string, html string")), streams)
        assert warc.make_seekable(spark, streams, archives).count() == 0
