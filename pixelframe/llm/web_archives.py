"""WARC archives with a Zstandard dictionary, written and read as Spark tables.

Every archive starts with a skippable frame that holds a dictionary built from
its own records, followed by one Zstandard frame per record, so a record can be
read on its own and still compresses as if it had seen the others.  Pages whose
content another page has already are short revisit records.

Archives are written by Spark's text writer, which commits them like any other
output and works on every file system Spark can reach.  A frame is binary, so
the "line separator" between records is an empty skippable frame: readers of
Zstandard pass over it.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixelframe.llm import text as texts
from pixelframe.session import shared_dir
from pixelframe.sources.tables import read_table

#: Payloads below this size are always stored.
REVISIT_BYTES = 100
DICTIONARY_BYTES = 64 << 10
#: Bytes of records from which an archive's dictionary is built.
SAMPLE_BYTES = 4 << 20
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame; all its bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()


def revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``payload_digest`` and, where a page with a smaller id has the same payload, ``refers_to``.

    ``pages`` has (id, url, payload).  Payloads under ``least`` bytes refer to none.
    """
    pages = pages.withColumn("payload_digest", F.sha2("payload", 256))
    first = (pages.where(F.octet_length("payload") >= least).groupBy("payload_digest")
             .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return pages.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when((F.col("id") > F.col("first")) | F.col("id").isNull(), F.col("first"))).drop("first")


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page is None else page}>", f"WARC-Date: {date}",
            "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too equal samples to train on: take them as they are
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write (id, url, payload, payload_digest, refers_to) as one archive per partition under ``path``.

    ``date`` is the records' WARC-Date, such as 2026-01-31T00:00:00Z.
    """
    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, held, size = None, [], 0

        def begin() -> tuple:
            built = _dictionary(held)
            data = built.as_bytes()
            out = [struct.pack("<II", DICTIONARY_FRAME, len(data)) + data]
            packer = zstandard.ZstdCompressor(level=6, dict_data=built)
            return packer.compress, out + [packer.compress(r) for r in held]

        def rows(values: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], names=["value"])

        for batch in batches:
            for chunk in texts.chunks(batch, "payload"):
                records = [_record(*row, date) for row in zip(*(c.to_pylist() for c in chunk.columns))]
                if compress:
                    yield rows([compress(r) for r in records])
                    continue
                held += records
                size += sum(map(len, records))
                if size >= SAMPLE_BYTES:
                    compress, out = begin()
                    held = []
                    yield rows(out)
        if held:
            yield rows(begin()[1])

    (pages.select("id", "url", "payload", "payload_digest", "refers_to").mapInArrow(frames, "value binary")
     .select(F.col("value").cast("string")).write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 0)
     .text(path))


def _records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't start with a dictionary frame")
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive[8:8 + size]))
    with io.BufferedReader(unpack.stream_reader(archive, read_across_frames=True), 1 << 20) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError("a record doesn't start with its version")
            head: dict[str, str] = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = stream.read(int(head["Content-Length"]))
            stream.read(4)
            yield head, block


def _page(uri: str | None) -> int | None:
    number = (uri or "")[len("<urn:page:"):-1]
    return int(number) if number else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives under ``path``.

    Returns page_id, url, record_type, refers_to, payload (null for revisits), and
    of the full payload payload_bytes and payload_digest.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.int64(), pa.string()]

        def rows(out: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

        for batch in batches:
            for archive in batch.column("content"):
                out, size = [], 0
                for head, block in _records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    whole = head["WARC-Type"] == "response"
                    length = len(payload) if whole else int(http.rpartition(b"Content-Length: ")[2])
                    digest = sha256(payload).hexdigest() if whole else head["WARC-Payload-Digest"].partition(":")[2]
                    out.append((_page(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"],
                                _page(head.get("WARC-Refers-To")), payload if whole else None, length, digest))
                    size += len(block)
                    if size > texts.CHUNK_BYTES:
                        yield rows(out)
                        out, size = [], 0
                if out:
                    yield rows(out)

    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content").mapInArrow(
        parse, "page_id bigint, url string, record_type string, refers_to bigint, payload binary, "
               "payload_bytes bigint, payload_digest string")


def archive(pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url",
            html_col: str = "html") -> DataFrame:
    """Archive ``pages`` under ``path`` and return what the archives hold (see ``read_archives``).

    A null html is an empty payload, a null url leaves out the record's URI.  Of
    rows with equal payloads and ids, all are responses; a row without an id refers
    to the page that has one.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
                        F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload"))
    write_archives(revisits(rows), path, date)
    return read_archives(pages.sparkSession, path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records, read back from the archives."""
    date = spark.sql("SELECT date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    return archive(read_table(spark, tables_dir, "pages"), shared_dir(spark, "archives", unique=True), date).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
