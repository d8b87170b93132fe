"""WARC archives of web pages: writing, normalising and reading back.

``write_archives`` writes pages the way many tools deliver them, as one gzip
stream over a whole file, which cannot be read from the middle.
``normalise`` inflates each such file once, writes every record again as a
gzip member of its own, and writes an index beside it with the place of each
record.  ``read_records`` then reads any record on its own through the index.

Pages of equal payload are stored once: the one with the largest id as a
response, the others as revisits that name it.

All files go to the shared folder of the session.  A task writes files of new
names and reports them when it ends; only reported files are read, so a task
that is run again after a lost executor leaves nothing double.  Records are
streamed, so memory holds one record at a time.

Defined results: a null payload is an empty one; of rows that repeat id and
payload, each is a record of its own and all are responses if their id is the
largest; an empty table gives no files and an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import run_folder

FILES = "path string, index string, n_records long"
INDEX = "path string, offset long, length long, record_id string"
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)
SCHEME = "urn:page:"


def _location(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI of any store that pyarrow knows."""
    return pyarrow.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, label: str, refers_to: int | None) -> bytes:
    """One WARC record: the whole HTTP response, or a revisit with the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{SCHEME}{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{label}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {''.join(url.split())}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <{SCHEME}{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """The records of an inflated stream, each with its closing line breaks."""
    held, wanted = bytearray(), 0
    for chunk in chunks:
        held += chunk
        while True:
            if not wanted:
                end = held.find(b"\r\n\r\n")
                if end < 0:
                    break
                wanted = end + 4 + int(header(bytes(held[:end]))["content-length"]) + 4
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def header(raw: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in raw.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def inflated(source: BinaryIO, size: int = 1 << 20) -> Iterator[bytes]:
    """The bytes of a gzip file of one or more members."""
    member = zlib.decompressobj(31)
    while chunk := source.read(size):
        while chunk:
            yield member.decompress(chunk)
            chunk = member.unused_data
            if member.eof:
                member = zlib.decompressobj(31)


def with_originals(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``, the largest id of equal payloads or null if it is the row's own."""
    read = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    ).withColumn("sha", F.sha1("payload"))
    # Summed before the shuffle; only payloads that recur are looked up.
    original = read.groupBy("sha").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    found = read.join(original.drop("n"), "sha", "left")
    long_enough = F.octet_length("payload") >= min_bytes
    refers_to = F.when(long_enough & (F.col("original") != F.col("page_id")), F.col("original"))
    return found.select("page_id", "url", "payload", "sha", refers_to.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes each partition of ``with_originals`` as one archive in one gzip stream; returns the list of files."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _location(folder)
        path, written, out, squeeze = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, None, zlib.compressobj(1, zlib.DEFLATED, 31)
        for batch in batches:
            for row in batch.itertuples():
                out = out or system.open_output_stream(path, compression=None)
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                label = base64.b32encode(bytes.fromhex(row.sha)).decode()
                page_id = "" if pd.isna(row.page_id) else int(row.page_id)
                out.write(squeeze.compress(record(page_id, row.url, row.payload, label, refers_to)))
                written += 1
        if out:
            out.write(squeeze.flush())
            out.close()
            yield pd.DataFrame({"path": [path], "index": [None], "n_records": [written]})

    return _listed(pages, write, folder, "archives")


def normalise(files: DataFrame, folder: str) -> DataFrame:
    """Rewrites every listed archive with a gzip member for each record and an index file beside it."""

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = _location(folder)
        for batch in batches:
            for row in batch.itertuples():
                path = f"{base}/{uuid.uuid4().hex}.warc.gz"
                at = written = 0
                with (
                    system.open_input_stream(row.path, compression=None) as source,
                    system.open_output_stream(path, compression=None) as out,
                    system.open_output_stream(f"{path}.cdx", compression=None) as index,
                ):
                    for one in split_records(inflated(source)):
                        squeeze = zlib.compressobj(4, zlib.DEFLATED, 31)
                        member = squeeze.compress(one) + squeeze.flush()
                        name = header(one[: one.index(b"\r\n\r\n")])["warc-record-id"]
                        out.write(member)
                        index.write(f"{at} {len(member)} {name}\n".encode())
                        at, written = at + len(member), written + 1
                yield pd.DataFrame({"path": [path], "index": [f"{path}.cdx"], "n_records": [written]})

    return _listed(files.repartition(max(1, files.count())), rewrite, folder, "normalised")


def _listed(rows: DataFrame, write, folder: str, name: str) -> DataFrame:
    """Runs a writing job once and keeps the list of what its finished tasks wrote."""
    rows.mapInPandas(write, FILES).write.parquet(f"{folder}/{name}-list")
    return rows.sparkSession.read.schema(FILES).parquet(f"{folder}/{name}-list")


def parse(one: bytes) -> tuple:
    """Page id, address, payload length, digest, type, original and payload of one inflated record."""
    end = one.index(b"\r\n\r\n")
    head = header(one[:end])
    http_end = one.index(b"\r\n\r\n", end + 4)
    length = int(header(one[end + 4 : http_end])["content-length"])
    number = lambda name: int(name[len(SCHEME) + 1 : -1]) if name and name[len(SCHEME) + 1 : -1] else None
    stored = head["warc-type"] == "response"
    payload = one[http_end + 4 : -4] if stored else None
    label = digest(payload) if stored else head["warc-payload-digest"].removeprefix("sha1:")
    if stored and (len(payload) != length or head["warc-payload-digest"] != f"sha1:{label}"):
        raise ValueError(f"record {head['warc-record-id']} is damaged")
    return (
        number(head["warc-record-id"]), head.get("warc-target-uri"), length, label, head["warc-type"],
        number(head.get("warc-refers-to")), payload,
    )


def read_records(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the normalised archives, each read at its place in the index; payloads are checked by digest."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = _location(folder)
        names = [column.split()[0] for column in RECORDS.split(", ")]
        for batch in batches:
            for row in batch.itertuples():
                with (
                    system.open_input_stream(row.index, compression=None) as index,
                    system.open_input_file(row.path) as source,
                ):
                    places, rest, out, size = iter(lambda: index.read(1 << 20), b""), b"", [], 0
                    for chunk in places:
                        *lines, rest = (rest + chunk).split(b"\n")
                        for line in lines:
                            offset, length = map(int, line.split(b" ")[:2])
                            source.seek(offset)
                            found = parse(zlib.decompress(source.read(length), 31))
                            out.append(found if with_payload else (*found[:-1], None))
                            size += found[2] if with_payload else 100
                            if size > 1 << 23:
                                yield _typed(out, names)
                                out, size = [], 0
                    if out:
                        yield _typed(out, names)

    return files.repartition(max(1, files.count())).mapInPandas(read, RECORDS)


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived(spark: SparkSession, pages: DataFrame, min_bytes: int = 0, with_payload: bool = True) -> DataFrame:
    """Writes ``pages`` (``page_id``, ``url``, ``html``) to archives, normalises them and reads every record back."""
    folder = run_folder(spark, "archives")
    raw = write_archives(with_originals(pages, min_bytes), folder)
    return read_records(normalise(raw, folder), folder, with_payload)
