"""Web archives with a two-level index of their captures.

Pages become WARC records, each compressed by itself, in one archive file per
task.  Captures are sorted by key, the url with its host reversed, and their
lines are compressed in blocks.  A directory has one row for each block: its
first key and its place.  A lookup finds the index file, searches its
directory by bisection, reads one block and then only the records it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.batches import read_table
from emporium.llm.link_trust import host_of
from emporium.session import work_dir
from emporium.sources.tables import materialize

BLOCK_LINES = 1_000
CAPTURED_AT = "1970-01-01T00:00:00Z"


@dataclass(frozen=True)
class Archive:
    """Where an archive's parts are; ``directory`` has a row for each block of the index."""

    folder: str
    directory: DataFrame


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


class _Output:
    """One new file of a task; its name is never used twice, so a task that runs again spoils nothing."""

    def __init__(self, folder: str, ending: str):
        self.path, self.at = f"{folder}/{uuid.uuid4().hex}{ending}", 0
        system, path = _open(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = system.open_output_stream(path, compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        packed = gzip.compress(data, 5, mtime=0)
        place = self.at, len(packed)
        self.stream.write(packed)
        self.at += len(packed)
        return place


def capture_key(url: Column) -> Column:
    """The url without scheme, its host's labels reversed, so that a site's captures sort together."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))
    plain = F.coalesce(url, F.lit(""))
    return F.when(plain.contains("://"), F.concat(F.array_join(F.reverse(F.split(host_of(url), r"\.")), ","),
                                                  F.lit(")"), rest)).otherwise(plain)


def record(url: str | None, page_id: int | None, payload: bytes, digest: str, refers_to: int | None,
           is_revisit: bool) -> bytes:
    """A WARC record of an HTTP response, or of a revisit, which keeps the headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {CAPTURED_AT}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if is_revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    return {name.lower(): value for name, _, value in (x.partition(": ") for x in lines.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> tuple[str, int, str, int | None, bytes]:
    """``(type, payload size, payload digest, refers to, payload)``; a revisit's payload is empty."""
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    if warc["warc-type"] == "response" and sha1_base32(payload) != digest:
        raise ValueError(f"damaged record {warc['warc-record-id']}")
    refers = warc.get("warc-refers-to")
    return (warc["warc-type"], int(_headers(http)["content-length"]), digest,
            int(refers[len("<urn:page:"):-1]) if refers else None, payload)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> Archive:
    """Write all pages (``page_id, url, html``) below ``folder`` and index them.

    Of pages with equal payloads of at least ``min_revisit_bytes``, that with
    the largest ``page_id`` is stored and the others refer to it.  Null html is
    an empty payload.  Null urls are captured under the empty key, repeated
    rows once each; a page without an id refers to one that has an id.
    """
    rows = pages.select(F.col("page_id").cast("bigint"), "url", capture_key(F.col("url")).alias("key"),
                        F.coalesce("html", F.lit("")).alias("html")).withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    copies = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", "sha1").distinct()
    stored = copies.groupBy("sha1").agg(F.max("page_id").alias("refers_to"))
    copies = copies.join(stored, "sha1").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select(
        F.col("page_id").alias("_id"), F.col("sha1").alias("_sha1"), "refers_to")
    rows = rows.join(copies, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("sha1") == F.col("_sha1")), "left")
    rows = rows.select("page_id", "url", "key", "html", "refers_to", F.col("_sha1").isNotNull().alias("is_revisit"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file = None
        for frame in frames:
            lines = []
            for row in frame.astype({"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                file = file or _Output(f"{folder}/archive", ".warc.gz")
                payload = row.html.encode("utf-8", "replace")
                page, refers = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                place = file.add(record(row.url, page, payload, sha1_base32(payload), refers, row.is_revisit))
                lines.append((row.key, page, file.path, *place))
            yield pd.DataFrame(lines, columns=["key", "page_id", "file", "start", "size"]).astype({"page_id": "Int64"})
        if file:
            file.stream.close()

    captures = materialize(rows.mapInPandas(
        write, "key string, page_id bigint, file string, start bigint, size bigint"), "captures", folder)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, lines, blocks = None, [], []

        def flush() -> None:
            blocks.append((lines[0][0], lines[-1][0], file.path, *file.add(json.dumps(lines).encode())))
            lines.clear()

        for frame in frames:
            for row in frame.astype({"page_id": "Int64"}).itertuples(index=False):
                file = file or _Output(f"{folder}/index", ".cdx.gz")
                lines.append((row.key, None if pd.isna(row.page_id) else int(row.page_id), row.file, row.start, row.size))
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if file:
            file.stream.close()
        yield pd.DataFrame(blocks, columns=["first_key", "last_key", "file", "start", "size"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return Archive(folder, materialize(ordered.mapInPandas(
        index, "first_key string, last_key string, file string, start bigint, size bigint"), "directory", folder))


def _read(files: dict[str, object], path: str, start: int, size: int) -> bytes:
    """Unpack a range of a file; keeps the last file open."""
    if path not in files:
        files.clear()
        system, local = _open(path)
        files[path] = system.open_input_file(local)
    return gzip.decompress(files[path].read_at(size, start))


def find_captures(archive: Archive, keys: DataFrame) -> DataFrame:
    """The captures of ``keys`` (column ``key``): ``key, page_id, file, start, size``; unknown keys have none."""
    # One row for each index file, as many as the tasks that wrote them.
    ranges = [tuple(r) for r in archive.directory.groupBy("file").agg(
        F.min("first_key").alias("a"), F.max("last_key").alias("b")).orderBy("a", "b").select("a", "b", "file").collect()]
    firsts, lasts = [r[0] for r in ranges], [r[1] for r in ranges]

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([(key, ranges[i][2]) for key in frame["key"]
                                for i in range(bisect_left(lasts, key), bisect_right(firsts, key))], columns=["key", "file"])

    def search(wanted: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        blocks, found, files = blocks.sort_values("start"), [], {}
        first, last = blocks["first_key"].tolist(), blocks["last_key"].tolist()
        keys = set(wanted["key"])
        for i in sorted({i for key in keys for i in range(bisect_left(last, key), bisect_right(first, key))}):
            at = blocks.iloc[i]
            found += [x for x in json.loads(_read(files, at["file"], int(at["start"]), int(at["size"]))) if x[0] in keys]
        return pd.DataFrame(found, columns=["key", "page_id", "file", "start", "size"]).astype({"page_id": "Int64"})

    asked = keys.select("key").where("key is not null").distinct().mapInPandas(deal, "key string, file string")
    return asked.groupBy("file").cogroup(archive.directory.groupBy("file")).applyInPandas(
        search, "key string, page_id bigint, file string, start bigint, size bigint")


def read_records(captures: DataFrame) -> DataFrame:
    """Read captures' records: ``page_id, record_type, payload_bytes, payload_digest, refers_to, payload``."""
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files: dict[str, object] = {}
        for frame in frames:
            rows = [(page, *parse_record(_read(files, file, start, size))) for page, file, start, size in zip(
                frame["page_id"].astype("Int64"), frame["file"], frame["start"].tolist(), frame["size"].tolist())]
            yield pd.DataFrame(rows, columns=["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to",
                                              "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    # Ranges of a file go to one task in their order there; large files are shared out in parts.
    part = F.floor(F.col("start") / (64 << 20))
    return captures.repartition("file", part).sortWithinPartitions("file", "start").mapInPandas(
        read, "page_id bigint, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, "
              "payload binary")


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then look each url up in the index and read its captures back."""
    pages = read_table(spark, folder, "pages")
    archive = write_archive(pages, work_dir(spark, "warc"))
    captures = find_captures(archive, pages.select(capture_key(F.col("url")).alias("key")))
    return read_records(captures).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
