"""Web pages as WARC archives: written, made seekable, and read back in parallel.

Spark's text writer makes archives that are one gzip stream each, which can only be read from
the start.  ``make_seekable`` inflates such a stream once, writes every record as a gzip member
of its own, and puts an index of offsets beside each archive.  ``read_archives`` then spreads the
records of the index over tasks, whatever the size of an archive.

Archives lie in a folder that all executors share.  An archive gets its name only when it is
complete, and a task that runs again writes the same bytes, so lost executors do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Staging
from ..sources.tables import read_table
from .skew import look_up

#: Ids of records are this text and the page's id.
PAGE_ID = "urn:page:"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
INDEX_SUFFIX = ".index.jsonl"
INDEX = "archive string, offset long, size long, record_id string, record_type string"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Payloads that are returned to Spark at a time.
BATCH_BYTES = 16 << 20
FIELD = re.compile(rb"(?m)^([A-Za-z-]+):[ \t]*(.*?)[ \t]*\r?$")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC headers state it."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE_32)


def page_records(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The WARC record of every page (``page_id``, ``url``, ``html``) as column ``record``, without its last line feed.

    Of pages with equal content of at least ``min_bytes``, the one with the largest ``page_id`` is
    stored; the others revisit it.  Pages that repeat that id are stored as well.  Null content is empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", payload_digest(F.col("payload")))
    big = F.octet_length("payload") >= min_bytes
    stored = pages.where(big).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = look_up(pages, stored, ["digest"], "page_id")
    again = F.coalesce(big & (F.col("stored") != F.coalesce("page_id", F.col("stored") - 1)), F.lit(False))
    record_id = lambda page_id: F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(F.lit(HTTP_HEAD), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n"))
    size = F.octet_length(head) + F.when(again, 0).otherwise(F.octet_length("payload"))
    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")), ("WARC-Record-ID", record_id(F.col("page_id"))), ("WARC-Date", now),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), ("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        ("WARC-Refers-To", F.when(again, record_id(F.col("stored")))), ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", size.cast("string")),
    ]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields]
    body = F.when(again, "").otherwise(F.col("payload").cast("string"))
    return pages.select(F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), head, body, F.lit("\r\n\r")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write a column of records as archives of one gzip stream each."""
    records.write.mode("errorifexists").option("compression", "gzip").option("lineSep", "\n").text(folder)


def cut_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records from the consecutive pieces of an archive's content."""
    held, wanted = bytearray(), 1
    for chunk in chunks:
        held += chunk
        at = 0
        while len(held) - at >= wanted:
            end = held.find(b"\r\n\r\n", at)
            if end < 0:
                wanted = len(held) - at + 1
                break
            wanted = end - at + 8 + int(dict(fields(held[at : end + 2]))["content-length"])
            if len(held) - at >= wanted:
                yield bytes(held[at : at + wanted])
                at, wanted = at + wanted, 1
        del held[:at]
    if held.strip():
        raise ValueError("the archive ends within a record")


def fields(head: bytes) -> Iterator[tuple[str, str]]:
    """Names, in lower case, and values of a header's fields."""
    for name, value in FIELD.findall(head):
        yield name.decode().lower(), value.decode("utf-8", "replace")


def store_at(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder's address; Hadoop's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri)) if ":" in uri else (fs.LocalFileSystem(), uri)


def make_seekable(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all archives in ``source`` with one gzip member per record, and return the index.

    Each archive keeps its name in the new folder ``target`` and gets a file of JSON lines with the
    offset and size of every record beside it.  An archive is read as a stream by one task,
    which holds one record at a time.  Archives that end within a record are an error.
    """
    store, path = store_at(target)
    store.create_dir(path, recursive=True)
    lines = spark.read.option("lineSep", "\n").text(source).select(
        F.when(F.col("value").startswith("WARC/1."), F.col("_metadata.file_name")).alias("archive"), F.col("value").cast("binary").alias("line")
    )

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = by_archive(batches)
        piece = next(pieces, None)
        while piece:
            name, following = piece[0], []

            def content() -> Iterator[bytes]:
                now = piece
                while now and now[0] == name:
                    yield now[1]
                    now = next(pieces, None)
                following.append(now)

            yield pa.RecordBatch.from_pydict({"records": pa.array([write_members(cut_records(content()), target, name)], pa.int64())})
            piece = following[0]

    lines.mapInArrow(rewrite, "records long").write.format("noop").mode("overwrite").save()
    return read_index(spark, target)


def by_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Archive and consecutive content, from lines of which the first of each record names the archive."""
    now = None
    for batch in batches:
        names, lines = batch["archive"].to_pylist(), batch["line"].to_pylist()
        cuts = [i for i, name in enumerate(names) if name is not None]
        start = 0
        for i in cuts:
            if names[i] != now:
                if i > start:
                    yield now, b"\n".join(lines[start:i]) + b"\n"
                now, start = names[i], i
        if start < len(lines):
            yield now, b"\n".join(lines[start:]) + b"\n"


def write_members(records: Iterator[bytes], folder: str, name: str) -> int:
    """Write records as gzip members with their index, and give both files their names at the end."""
    store, path = store_at(folder)
    name = re.sub(r"(\.txt|\.warc)?\.gz$", "", name) + ".warc.gz"
    passing, offset, count = f"{path}/.{uuid.uuid4().hex}", 0, 0
    with store.open_output_stream(passing, compression=None) as archive, store.open_output_stream(passing + INDEX_SUFFIX, compression=None) as index:
        for record in records:
            pack = zlib.compressobj(wbits=31)
            member = pack.compress(record) + pack.flush()
            archive.write(member)
            own = dict(fields(record[: record.index(b"\r\n\r\n") + 2]))
            entry = {"archive": name, "offset": offset, "size": len(member), "record_id": own.get("warc-record-id"), "record_type": own.get("warc-type")}
            index.write(json.dumps(entry).encode() + b"\n")
            offset, count = offset + len(member), count + 1
    store.move(passing, f"{path}/{name}")
    store.move(passing + INDEX_SUFFIX, f"{path}/{name}{INDEX_SUFFIX}")
    return count


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where every record of a folder's archives lies."""
    return spark.read.schema(INDEX).option("pathGlobFilter", f"*{INDEX_SUFFIX}").json(folder)


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of an index: ids, type, address, digest, size and content of their payload.

    Digest and size of a stored payload are computed from its bytes; a revisit, which has none,
    states those of the payload it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_at(folder)
        now, archive = None, None
        for batch in batches:
            out, held = [], 0
            for name, offset, size in zip(*(batch[i].to_pylist() for i in range(3))):
                if name != now:
                    if archive:
                        archive.close()
                    now, archive = name, store.open_input_file(f"{path}/{name}")
                out.append(parsed(zlib.decompress(archive.read_at(size, offset), wbits=31), with_payload))
                held += len(out[-1]["payload"] or b"")
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(out, kind)
                    out, held = [], 0
            yield pa.RecordBatch.from_pylist(out, kind)
        if archive:
            archive.close()

    names = [part.split(" ") for part in RECORD.split(", ")]
    kind = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[of]) for name, of in names])
    return index.select("archive", "offset", "size").mapInArrow(read, RECORD)


def parsed(record: bytes, with_payload: bool) -> dict:
    """The columns of ``RECORD`` for one record."""
    end = record.index(b"\r\n\r\n") + 4
    own = dict(fields(record[: end - 2]))
    block = record[end:-4]
    is_http = own.get("content-type", "").startswith("application/http")
    start = block.index(b"\r\n\r\n") + 4 if is_http else 0
    payload = block[start:]
    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    if own["warc-type"] == "revisit":
        payload, digest = None, own.get("warc-payload-digest", "").removeprefix("sha1:") or None
        stated = dict(fields(block[:start])).get("content-length")
        size = int(stated) if stated else None
    return {
        "record_id": own.get("warc-record-id"), "record_type": own["warc-type"], "url": own.get("warc-target-uri"), "refers_to": own.get("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size, "payload": payload if with_payload else None,
    }


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, make these seekable, and read every record back."""
    with Staging(spark, "archives") as staging:
        streams, archives = staging.path("streams"), staging.path("archives", keep=True)
        write_archives(page_records(read_table(spark, data_dir, "pages")), streams)
        index = make_seekable(spark, streams, archives)
    page_id = lambda name: F.regexp_extract(name, f"^<{PAGE_ID}(-?[0-9]+)>$", 1).try_cast("long")
    return read_archives(index, archives, with_payload=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to")
    )
