"""Web pages as WARC archives in seekable Zstandard bundles.

A bundle is a run of independent Zstandard frames, each with a group of whole records, and ends
with a seek table in a skippable frame, as the public seekable format has it. The index maps
each page to its bundle, frame, and place in the frame, so one record costs one small read.
Pages with equal payloads are stored once; the others become revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote, urlparse

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import written
from barsmith.session import new_run_dir

#: Magic numbers of the seek table's skippable frame and of its footer.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28
INDEX = "page_id long, bundle string, frame int, frame_at long, frame_bytes long, at long, bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, or of a plain local path; Hadoop's name for S3 folders is known, too."""
    parts = urlparse(uri.replace("s3a://", "s3://", 1) if uri.startswith("s3a://") else uri)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(uri)


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP head but no payload."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC head, HTTP head and payload of each record in a frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        start, at = end + 4, end + 4 + int(head["Content-Length"]) + 4
        http, _, payload = data[start : at - 4].partition(b"\r\n\r\n")
        yield head, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


class Bundle:
    """Writes records into one seekable bundle."""

    def __init__(self, folder: str):
        # A retried task writes under a new name; only the names in the index count.
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        files, path = opened(self.path)
        files.create_dir(path.rpartition("/")[0], recursive=True)
        self.out, self.sizes, self.held, self.index, self.at = files.open_output_stream(path, compression=None), [], bytearray(), [], 0

    def add(self, page_id: int, data: bytes) -> None:
        self.index.append((page_id, len(self.held), len(data)))
        self.held += data

    def close_frame(self) -> list[tuple]:
        """Writes the frame and returns its rows of the index."""
        if not self.held:
            return []
        frame = zstandard.compress(bytes(self.held))
        rows = [(i, self.path, len(self.sizes), self.at, len(frame), at, size) for i, at, size in self.index]
        self.out.write(frame)
        self.sizes.append((len(frame), len(self.held)))
        self.at += len(frame)
        self.held, self.index = bytearray(), []
        return rows

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(bundle: str) -> list[tuple[int, int]]:
    """Offset and compressed size of each frame, from the table at the bundle's end."""
    files, path = opened(bundle)
    with files.open_input_file(path) as f:
        size = f.size()
        frames, _, magic = struct.unpack("<IBI", f.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        sizes = [s for s, _ in struct.iter_unpack("<II", f.read_at(8 * frames, size - 9 - 8 * frames))]
    return [(sum(sizes[:k]), s) for k, s in enumerate(sizes)]


def read_frame(bundle: str, at: int, size: int) -> bytes:
    files, path = opened(bundle)
    with files.open_input_file(path) as f:
        return zstandard.decompress(f.read_at(size, at))


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes one record per page into bundles under a shared folder and returns the index.

    Of pages with equal payloads of `revisit_bytes` or more, the one with the largest page_id is the
    response and the others revisit it. A null html is an empty payload; a null url has no target; a page
    with a null page_id is always a response.
    An empty table writes nothing and gives an empty index. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    digest = F.sha1(html.cast("binary"))
    large = F.octet_length(html) >= revisit_bytes
    copies = pages.where(large).groupBy(digest.alias("digest")).agg(F.max("page_id").alias("first"), F.count("*").alias("copies"))
    copies = written(copies.where("copies > 1").select("digest", "first"), "warc-copies")
    rows = pages.select("page_id", "url", "html", F.when(large, digest).alias("digest")).join(copies, "digest", "left")
    rows = rows.select("page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))
    # As text, since pandas turns whole numbers beside nulls into floats, which round large ones.
    rows = rows.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundle = None
        names = [field.split()[0] for field in INDEX.split(", ")]
        for batch in batches:
            index = []
            for page_id, url, text, refers_to in batch.itertuples(index=False):
                bundle = bundle or Bundle(folder)
                page_id, refers_to = (None if pd.isna(i) else int(i) for i in (page_id, refers_to))
                bundle.add(page_id, record(page_id, url, text, refers_to, date))
                if len(bundle.held) >= FRAME_BYTES:
                    index += bundle.close_frame()
                    if bundle.at >= BUNDLE_BYTES:
                        bundle.close()
                        bundle = None
            if bundle:  # a frame ends with the batch, so that its index rows can be passed on
                index += bundle.close_frame()
            yield pd.DataFrame({name: pd.array([row[k] for row in index], "string" if name == "bundle" else "Int64") for k, name in enumerate(names)})
        if bundle:
            bundle.close()

    return written(rows.mapInPandas(write, INDEX), "warc-index")


def read_archives(index: DataFrame) -> DataFrame:
    """Reads every record of the indexed bundles, frame by frame.

    page_id, payload_bytes, payload_digest (base32 SHA-1 of the full payload), record_type and
    refers_to. Raises an error if a response's payload doesn't match its digest.
    """
    tasks = 4 * index.sparkSession.sparkContext.defaultParallelism
    frames = index.select("bundle", "frame_at", "frame_bytes").distinct().repartition(tasks)
    page = slice(len("<urn:page:"), -1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for bundle, at, size in batch.itertuples(index=False):
                found = []
                for head, http, payload in parse(read_frame(bundle, at, size)):
                    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{head['WARC-Record-ID']} in {bundle} is damaged")
                    refers_to = head.get("WARC-Refers-To")
                    found.append((
                        int(head["WARC-Record-ID"][page]) if head["WARC-Record-ID"][page] else None, int(http["Content-Length"]), digest, head["WARC-Type"],
                        int(refers_to[page]) if refers_to else None,
                    ))
                yield pd.DataFrame({name: pd.Series(c, dtype=kind) for (name, kind), c in zip(COLUMNS.items(), zip(*found), strict=True)})

    return frames.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


COLUMNS = {"page_id": "Int64", "payload_bytes": "int64", "payload_digest": "object", "record_type": "object", "refers_to": "Int64"}


def archive(pages: DataFrame) -> DataFrame:
    """Writes the pages to archives in the cluster's shared folder and reads them all back."""
    return read_archives(write_archives(pages, new_run_dir(pages.sparkSession, "warc")))
