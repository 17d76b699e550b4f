"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds the dictionary, which is
built from the archive's own first records.  Every record after it is a frame
of its own, so that a reader can seek to any record and unpack it alone.
Pages that repeat an archived payload are written as revisit records.
"""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchdown.llm.storage import stored, text_session
from touchdown.session import run_dir

#: Magic number of the skippable frame that holds a WARC file's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: First number of a finished Zstandard dictionary; others are raw content.
DICTIONARY_BYTES = 64 << 10
#: Bytes of records that a dictionary is built from, at most.
SAMPLE_BYTES = 4 << 20
#: An archive is closed when it has passed this size.
ARCHIVE_BYTES = 1 << 30
#: Payloads below this size are always stored.
MIN_REVISIT_BYTES = 100
#: Start of the names of records whose page has no key.
UNNAMED = "unnamed:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC 1.1 record: a response with the payload, or a revisit with its headers only."""
    digest = hashlib.sha256(payload).hexdigest()
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    name = f"{UNNAMED}{uuid.uuid4().hex}" if page_id is None else page_id
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{name}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + "".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary built from records; empty where they are too few or too alike for one."""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archive(out, records: Iterator[bytes], limit: int = ARCHIVE_BYTES) -> tuple[int, int]:
    """Writes records to a binary stream until ``limit`` bytes are passed; returns their number and the bytes written."""
    sample, held = [], 0
    for record in records:
        sample.append(record)
        held += len(record)
        if held >= min(SAMPLE_BYTES, limit):
            break
    data = build_dictionary(sample)
    written = out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
    packer = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    count = 0
    for record in sample:
        written += out.write(packer.compress(record))
        count += 1
    while written < limit and (record := next(records, None)) is not None:
        written += out.write(packer.compress(record))
        count += 1
    return count, written


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record in a binary stream, one frame at a time."""
    magic, size = struct.unpack("<II", source.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    data = source.read(size)
    packed = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data) if data else None)
    rest = b""
    while rest or (rest := source.read(1 << 20)):
        frame, parts = packed.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(1 << 20)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        fields = {k.lower(): v for k, v in fields.items()}
        yield fields, body[:int(fields["content-length"])]


def with_originals(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``key, url, html, refers_to``: the smallest key with the same payload, null for that row itself.

    Only payloads of at least 100 bytes are referred to.  Rows that share the
    smallest key are all originals.
    """
    pages = pages.select(F.col(key).alias("key"), "url", F.coalesce(F.col(html), F.lit("")).alias("html"))
    digest = F.when(F.octet_length("html") >= MIN_REVISIT_BYTES, F.sha2("html", 256))
    pages = pages.withColumn("digest", digest)
    first = pages.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("key").alias("original"), F.count("*").alias("n")).where("n > 1")
    found = pages.join(first, "digest", "left")
    other = F.coalesce(F.col("key") != F.col("original"), F.col("original").isNotNull())
    return found.select("key", "url", "html", F.when(other, F.col("original")).alias("refers_to"))


def located(spark: SparkSession, folder: str) -> str:
    """``folder`` with its file system; without one it lies where Spark itself would write, not on each worker's disk."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    place = store.makeQualified(path).toString()
    return f"file://{place.removeprefix('file:')}" if re.match("file:/(?!/)", place) else place


def write_archives(pages: DataFrame, key: str = "page_id", html: str = "html", folder: str | None = None,
                   limit: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes every page to archives in ``folder`` and returns ``path, records, bytes`` of each archive.

    ``folder`` is a location that all workers share, by default a new one below
    the shared folder.  A task starts its next archive when one has passed
    ``limit`` bytes.  Rows without a key are written too and read back without
    one; rows that share a key are records of their own.  Each attempt of a task writes files of its own name,
    and only those of attempts that ended well are in the returned table.
    """
    spark = text_session(pages.sparkSession)
    folder = located(spark, folder or run_dir(spark, "warc"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for k, url, text, other in zip(batch["key"], batch["url"], batch["html"], batch["refers_to"]):
                    yield page_record(*(None if pd.isna(x) else x for x in (k, url)), text.encode(),
                                      None if pd.isna(other) else other)

        task, waiting, part = TaskContext.get(), records(), 0
        store, base = fs.FileSystem.from_uri(folder)
        while (first := next(waiting, None)) is not None:
            name = f"{base}/pages-{task.partitionId():05d}-{part:03d}-{task.taskAttemptId()}.warc.zst"
            store.create_dir(base, recursive=True)
            with store.open_output_stream(name, compression=None) as out:
                count, size = write_archive(out, itertools.chain([first], waiting), limit)
            part += 1
            yield pd.DataFrame({"path": [name], "records": [count], "bytes": [size]})

    rows = with_originals(pages, key, html).withColumns({
        "key": F.col("key").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    return stored(rows.mapInPandas(write, "path string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: its page, type, the page it refers to, and its payload's size and digest.

    Payloads are unpacked and their digests computed anew; a revisit has its
    original's size and digest in its headers.  ``payload`` is null for revisits.
    """
    folder = located(archives.sparkSession, folder)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as source:
                    for fields, block in read_archive(source):
                        rows.append(_page_row(fields, block))
                        held += len(block)
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    names = ["page", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInPandas(read, "page string, url string, record_type string, refers_to string, "
                                    "payload_bytes long, payload_digest string, payload binary")


def _page_row(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    page, other = (fields.get(x, "").removeprefix("<urn:page:").removesuffix(">") for x in ("warc-record-id", "warc-refers-to"))
    page = None if page.startswith(UNNAMED) else page
    if fields["warc-type"] == "revisit":
        size = int(http.rpartition(b"Content-Length: ")[2])
        return page, fields.get("warc-target-uri"), "revisit", other, size, fields["warc-payload-digest"][7:], None
    digest = hashlib.sha256(payload).hexdigest()
    if digest != fields["warc-payload-digest"][7:]:
        raise ValueError(f"payload of page {page} does not match its digest")
    return page, fields.get("warc-target-uri"), "response", None, len(payload), digest, payload
