"""WARC archives compressed with a Zstandard dictionary of their own.

An archive starts with a skippable frame that holds a dictionary built from its first
records; every record follows as a frame of its own, so that any one can be read by its
offset. Pages with equal payloads are stored once: the others are ``revisit`` records that
name the record they repeat.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.tables import materialize, read

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records from which a dictionary is built, its size, and the archive size at which a new one starts.
SAMPLE_BYTES, DICTIONARY_BYTES, ARCHIVE_BYTES = 2 << 20, 64 << 10, 256 << 20


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC/1.1 record: the payload as an HTTP response, or a ``revisit`` of the page that has it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def dictionary_of(records: list[bytes]) -> bytes:
    """A dictionary built from ``records``, or raw content of theirs where there are too few to build one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    try:
        return zstandard.train_dictionary(size, records, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:DICTIONARY_BYTES]


class ArchiveWriter:
    """Writes records to one archive on any file system that Arrow reaches by URI."""

    def __init__(self, uri: str):
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.uri, self.out = uri, system.open_output_stream(path)
        self.waiting: list[bytes] = []
        self.held = self.records = self.size = 0
        self.compressor: zstandard.ZstdCompressor | None = None

    def add(self, data: bytes) -> None:
        self.records += 1
        if self.compressor:
            self._write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.held += len(data)
        if self.held >= SAMPLE_BYTES:
            self._begin()

    def _begin(self) -> None:
        words = dictionary_of(self.waiting)
        self._write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words), write_checksum=True)
        for data in self.waiting:
            self._write(self.compressor.compress(data))
        self.waiting = []

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def close(self) -> tuple[str, int, int]:
        if not self.compressor:
            self._begin()
        self.out.close()
        return self.uri, self.records, self.size


def read_archive(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record, one at a time."""
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_stream(path) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not start with a dictionary frame")
        words = zstandard.ZstdCompressionDict(source.read(size))
        reader = zstandard.ZstdDecompressor(dict_data=words).stream_reader(source, read_across_frames=True)
        rest = b""
        while True:
            while b"\r\n\r\n" not in rest:
                more = reader.read(1 << 16)
                if not more:
                    if rest:
                        raise ValueError(f"{uri} ends within a record")
                    return
                rest += more
            head, rest = rest.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            parts, missing = [rest], int(fields["Content-Length"]) + 4 - len(rest)
            while missing > 0:
                more = reader.read(max(missing, 1 << 16))
                if not more:
                    raise ValueError(f"{uri} ends within a record")
                parts.append(more)
                missing -= len(more)
            rest = b"".join(parts)
            end = int(fields["Content-Length"])
            yield fields, rest[:end]
            rest = rest[end + 4 :]


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; list the archives.

    The result has ``uri``, ``records`` and ``bytes`` of every complete archive. A task that is
    run again writes new files, and only those of the run that counts are listed. Null html is
    an empty payload, null urls are left out, and pages without an id never refer to others. Of
    equal payloads, the page with the smallest id has the ``response`` and the others ``revisit``
    it. Rows that share an id are judged each by its own payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.unhex(F.sha1(payload)).alias("digest")
    digests = materialize(pages.select("page_id", digest), "payload-digests")
    same = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    repeats = materialize(same.select("digest", "first"), "repeated-payloads")
    revisits = digests.join(repeats, "digest").where("page_id > first").select("page_id", "digest", F.col("first").alias("refers_to")).distinct()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, done = None, []
        for frame in frames:
            for page_id, url, data, refers_to in zip(frame["page_id"], frame["url"], frame["payload"], frame["refers_to"], strict=True):
                archive = archive or ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                archive.add(record(page_id, url, data, refers_to, date))
                if archive.size >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pd.DataFrame(done, columns=["uri", "records", "bytes"])

    rows = pages.select("page_id", "url", payload.alias("payload"), digest).join(revisits, ["page_id", "digest"], "left").drop("digest")
    rows = rows.withColumns({name: F.col(name).cast("string") for name in ("page_id", "refers_to")})
    return materialize(rows.mapInPandas(write, "uri string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives: ``page_id``, ``url``, ``record_type``, ``payload`` (null for revisits),
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``refers_to``."""

    def rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for uri in frame["uri"]:
                found, held = [], 0
                for fields, block in read_archive(uri):
                    head, payload = block.split(b"\r\n\r\n", 1)
                    length = int(head.rsplit(b"Content-Length: ", 1)[1])
                    page, refers_to = fields["WARC-Record-ID"], fields.get("WARC-Refers-To")
                    found.append((
                        int(page[10:-1]) if page.startswith("<urn:page:") else None,
                        fields.get("WARC-Target-URI"),
                        fields["WARC-Type"],
                        None if refers_to else payload,
                        length,
                        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        int(refers_to[10:-1]) if refers_to else None,
                    ))
                    held += len(payload)
                    if held > 8 << 20:
                        yield pd.DataFrame(found, columns=names, dtype=object)
                        found, held = [], 0
                yield pd.DataFrame(found, columns=names, dtype=object)

    names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
    schema = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    return archives.repartition(max(1, archives.count()), "uri").mapInPandas(rows, schema)


def shared_folder(spark: SparkSession) -> str:
    """A new folder with the file system that Spark resolves it to, so that a path without a scheme means the same to all."""
    marker = materialize(spark.range(1), "warc")
    return marker.inputFiles()[0].rsplit("/", 1)[0] + "/archives"


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    archives = write_archives(read(spark, tables_dir, "pages"), shared_folder(spark))
    return read_archives(archives).drop("payload", "url")
