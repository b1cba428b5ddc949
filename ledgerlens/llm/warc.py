"""WARC archives as seekable Zstandard bundles, with an index that finds any record without reading the rest.

Records are grouped into independent frames. A skippable frame at the end of each bundle lists
the sizes of the others (the seek table of Zstandard's seekable format), so a
reader jumps to the frame that holds a record and decompresses only that one.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize, new_run_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 32 << 20
LEVEL = 3
SKIPPABLE = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
# Number of frames, flags and a magic number.
FOOTER_BYTES = 9
PAGE = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "id string, bundle string, frame int, start long, length long"
RECORD = "id string, url string, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


class Record(NamedTuple):
    """What a WARC record says; ``id`` is None for a page without a key, ``payload`` for a revisit."""

    id: str | None
    url: str
    type: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(id: str | None) -> str:
    """A page's record is named after its key, one without a key by a name that no other record has."""
    return uuid.uuid4().urn if id is None else f"{PAGE}{id}"


def page_key(name: str) -> str | None:
    """The key of the page that a record name in angle brackets stands for."""
    return name[1 + len(PAGE) : -1] if name.startswith(f"<{PAGE}") else None


def encode_record(id: str | None, url: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC/1.1 record of an HTTP response, or of a revisit that leaves the payload to the record it refers to."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_name(id)}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join(url.split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{record_name(refers_to)}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def decode_records(data: bytes) -> Iterator[Record]:
    """All records of a decompressed frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        warc = _headers(data[at:end])
        start = end + 4
        at = start + int(warc["Content-Length"])
        body = data.index(b"\r\n\r\n", start) + 4
        http = _headers(data[start : body - 4])
        response = warc["WARC-Type"] == "response"
        refers_to = warc.get("WARC-Refers-To")
        yield Record(
            page_key(warc["WARC-Record-ID"]),
            warc["WARC-Target-URI"],
            warc["WARC-Type"],
            refers_to and page_key(refers_to),
            int(http["Content-Length"]),
            warc["WARC-Payload-Digest"].removeprefix("sha1:"),
            data[body:at] if response else None,
        )
        at += 4


def seek_table(sizes: list[tuple[int, int]]) -> bytes:
    """The footer of a bundle from the compressed and decompressed size of each frame."""
    entries = b"".join(struct.pack("<II", *size) for size in sizes)
    return struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(sizes), 0, SEEKABLE)


def frames(bundle: bytes) -> list[tuple[int, int]]:
    """Start and compressed size of each frame, read from the seek table that ends a bundle; its end alone will do."""
    count, _, magic = struct.unpack("<IBI", bundle[-FOOTER_BYTES:])
    if magic != SEEKABLE:
        raise ValueError("not a seekable Zstandard bundle")
    found, at = [], 0
    for size, _ in struct.iter_unpack("<II", bundle[-FOOTER_BYTES - 8 * count : -FOOTER_BYTES]):
        found.append((at, size))
        at += size
    return found


def read_record(folder: str, bundle: str, frame: int, start: int, length: int) -> Record:
    """The record that an index row points to. Of the bundle, only the seek table and the record's frame are read."""
    files, path = fs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{path}/{bundle}") as file:
        end = file.size()
        count = struct.unpack("<IBI", file.read_at(FOOTER_BYTES, end - FOOTER_BYTES))[0]
        table = FOOTER_BYTES + 8 * count
        at, size = frames(file.read_at(table, end - table))[frame]
        data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
    return next(decode_records(data[start : start + length]))


class BundleWriter:
    """Collects records into frames and writes bundles to ``folder``, each under a name of its own.

    A task that runs twice writes other files; only those that its index names count.
    """

    def __init__(self, folder: str):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL)
        self._open()

    def _open(self) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.data, self.sizes, self.frame, self.rows = bytearray(), [], bytearray(), []

    def _close_frame(self) -> None:
        if self.frame:
            packed = self.compressor.compress(bytes(self.frame))
            self.sizes.append((len(packed), len(self.frame)))
            self.data += packed
            self.frame = bytearray()

    def add(self, id: str | None, record: bytes) -> None:
        """Append a record; a frame is closed once it is full."""
        self.rows.append((id, self.name, len(self.sizes), len(self.frame), len(record)))
        self.frame += record
        if len(self.frame) >= FRAME_BYTES:
            self._close_frame()

    def full(self) -> bool:
        """Whether the bundle has reached its size."""
        return len(self.data) >= BUNDLE_BYTES

    def close(self) -> list[tuple]:
        """Write the bundle with its seek table and return its index rows."""
        rows = self.rows
        if rows:
            self._close_frame()
            with self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None) as out:
                out.write(bytes(self.data) + seek_table(self.sizes))
        self._open()
        return rows


def write_archives(pages: DataFrame, folder: str, date: str, key: str = "page_id", payload: str = "html") -> DataFrame:
    """Write a WARC record for each page into bundles under ``folder``; returns their index.

    Of pages with equal payloads the one with the largest key is the response, the others revisit it; if rows
    repeat that key, each is a response. Pages without a key revisit one that has a key, and are responses if none has.
    A null payload is empty. Other columns are not read, whatever their names. Equal payloads are found by digest: only digests and keys are grouped, and the pages themselves
    are joined to one row per digest, so many copies of a page are no group that one task must hold.
    The index has ``id``, ``bundle`` (file name), ``frame``, and ``start`` and ``length`` within the frame.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(
        F.col(key).alias("key"), F.coalesce("url", F.lit("")).alias("url"), body.alias("payload"), F.sha1(body).alias("digest")
    )
    first = materialize(
        rows.groupBy("digest").agg(F.max("key").alias("response"), F.count("*").alias("copies")).where("copies > 1")
    )
    marked = rows.join(first.select("digest", "response"), "digest", "left").select(
        F.col("key").cast("string").alias("id"),
        "url",
        "payload",
        F.when(~F.col("key").eqNullSafe(F.col("response")), F.col("response").cast("string")).alias("refers_to"),
    )

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer, columns = BundleWriter(folder), ["id", "bundle", "frame", "start", "length"]
        for batch in batches:
            for id, url, text, refers_to in batch.itertuples(index=False, name=None):
                writer.add(id, encode_record(id, url, date, text.encode(), refers_to))
                if writer.full():
                    yield pd.DataFrame(writer.close(), columns=columns)
        yield pd.DataFrame(writer.close(), columns=columns)

    return materialize(marked.mapInPandas(write, INDEX))


def read_archives(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the bundles that ``index`` names, as Spark reads them from ``folder``."""
    spark = index.sparkSession
    names = index.select("bundle").distinct()
    if names.isEmpty():
        return spark.createDataFrame([], RECORD)
    bundles = (
        spark.read.format("binaryFile")
        .load(f"{folder}/*.warc.zst")
        .select(F.element_at(F.split("path", "/"), -1).alias("bundle"), "content")
        .join(names, "bundle", "left_semi")
    )

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle in batch["content"]:
                for at, size in frames(bundle):
                    found = pd.DataFrame(decode_records(opener.decompress(bundle[at : at + size])), columns=Record._fields)
                    sound = [p is None or payload_digest(p) == d for p, d in zip(found["payload"], found["payload_digest"])]
                    if not all(sound):
                        raise ValueError("a payload does not match its digest")
                    yield found if payloads else found.assign(payload=None)

    return bundles.select("content").mapInPandas(read, RECORD)


def new_archive_folder(spark) -> str:
    """A folder for the archives of one run, under the cluster's shared folder."""
    folder = new_run_dir(spark, "archives")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    return path.toString()
