"""Web archives: pages written as WARC files by Spark tasks, and read back.

Pages are dealt into shards by ranges of their id and sorted within them, so the same pages always
give the same files. A task writes its shard as one or more files of bounded compressed size, each
record a gzip member of its own. Files get temporary names that no other attempt uses; the manifest
lists those of the attempts that Spark accepted, and a second job gives them their final names.
Whoever reads the manifest sees whole files only.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemaflow.session import cut_lineage

#: Ids in a shard, compressed bytes after which a file ends, and the size from which equal payloads are stored once.
IDS = 10_000
FILE_BYTES = 16_000_000
LEAST_REVISIT = 1_000
#: Up to so many repeated payloads, their digests are broadcast, which saves moving the pages; more are joined by a shuffle.
BROADCAST_DIGESTS = 200_000
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "temporary string, final string, records long, bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """A response record with its payload, or a revisit record that refers to another page's response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def zipped(data: bytes) -> bytes:
    """A gzip member without a time, so that equal data give equal bytes."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def members(stream, piece: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpacker, parts = zlib.decompressobj(31), []
    while data := stream.read(piece):
        while data:
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(31), []
    if any(parts):
        raise ValueError("the last record is cut off")


def parsed(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload size, payload digest, type and page referred to of a record, after checking its digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(headers["Content-Length"])]

    def hexed(name: str) -> str:
        return base64.b32decode(headers[name].removeprefix("sha1:")).hex()

    if hashlib.sha1(block).hexdigest() != hexed("WARC-Block-Digest") or rest[len(block) :] != b"\r\n\r\n":
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, hexed("WARC-Payload-Digest")):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")

    def page(name: str) -> int | None:
        value = headers[name].removeprefix("<urn:page:").removesuffix(">")
        return None if value == "None" else int(value)

    return page("WARC-Record-ID"), size, hexed("WARC-Payload-Digest"), headers["WARC-Type"], page("WARC-Refers-To") if revisit else None


def _write_shards(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        shard, number, parts, size = None, 0, [], 0

        def finished() -> pa.RecordBatch:
            name = f"{root}/pages-{shard:012}-{number:05}.warc.gz"
            temporary = f"{name}.{uuid.uuid4().hex}.tmp"
            with files.open_output_stream(temporary, compression=None) as out:
                for part in parts:
                    out.write(part)
            return pa.record_batch([[temporary], [name], [len(parts)], [size]], ["temporary", "final", "records", "bytes"])

        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "page_id", "url", "html", "refers_to")), strict=True):
                own, page_id, url, html, refers_to = (x.as_py() for x in row)
                if parts and (own != shard or size >= file_bytes):
                    yield finished()
                    number, parts, size = number + 1 if own == shard else 0, [], 0
                shard = own
                parts.append(zipped(record(page_id, url, (html or "").encode(), refers_to)))
                size += len(parts[-1])
        if parts:
            yield finished()

    return write, MANIFEST


def _commit(folder: str):
    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, final in zip(batch.column("temporary").to_pylist(), batch.column("final").to_pylist(), strict=True):
                # A repeated task finds its work done.
                if files.get_file_info(temporary).type != fs.FileType.NotFound:
                    files.move(temporary, final)
                elif files.get_file_info(final).type == fs.FileType.NotFound:
                    raise FileNotFoundError(final)
            yield batch

    return commit, MANIFEST


def write_archive(pages: DataFrame, folder: str, ids: int = IDS, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files to ``folder`` and return the manifest.

    ``folder`` is a new folder on storage that all executors share, as a path or URI. Of pages with
    equal payloads of at least ``LEAST_REVISIT`` bytes, the one with the largest id keeps the
    payload and the others refer to it. A null html is an empty payload, a null url an empty address.
    Pages with a null id share a shard of their own. Repeated ids give repeated records. The manifest is
    (temporary, final, records, bytes) per file and is also stored in ``folder``/manifest.
    """
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    known = pages.select("page_id", "url", payload.alias("html")).withColumn("digest", F.sha1("html"))
    kept = (
        known.where(F.octet_length("html") >= LEAST_REVISIT)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "kept")
    )
    kept = cut_lineage(kept)
    if kept.count() <= BROADCAST_DIGESTS:
        kept = F.broadcast(kept)
    shard = F.coalesce(F.floor(F.col("page_id") / ids) + 1, F.lit(0))
    sorted_pages = (
        known.join(kept, "digest", "left")
        .select(shard.alias("shard"), "page_id", "url", "html", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))
        .repartition("shard")
        .sortWithinPartitions("shard", "page_id", "url")
    )
    written = cut_lineage(sorted_pages.mapInArrow(*_write_shards(folder, file_bytes)))
    written.mapInArrow(*_commit(folder)).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the manifest's files: (page_id, payload_bytes, payload_digest, record_type, refers_to).

    Size and digest are those of the full payload, also where it is stored with another page. A
    damaged record fails the job.
    """
    folder = folder if "://" in folder else f"file://{folder.removeprefix('file:')}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
        for batch in batches:
            for name in batch.column("final").to_pylist():
                with files.open_input_stream(name, compression=None) as stream:
                    rows = [parsed(m) for m in members(stream)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    # A task for each file, or for a few where there are very many.
    tasks = min(max(manifest.count(), 1), 10_000)
    return manifest.select("final").repartition(tasks).mapInArrow(read, RECORDS)
