"""Web archives with a two-level capture index.

Captures are written as WARC records, each its own gzip member, so any record can be read
alone.  The index sorts captures by url key (host labels reversed) and packs them into
compressed blocks.  Each index file ends with a sparse directory of its blocks' first
keys, and one small table holds the first key of every file.  A lookup searches that table
and the directory by bisection, then reads one block and the record by their byte ranges.

Files are written by tasks under names of their own and are known only by the rows that
the task returns, so a task that is run again leaves nothing that a reader could mistake.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstream.llm.settings import prepare_corpus
from jobstream.session import load, materialize, run_folder

_NO_ID = -2 ** 63
CAPTURES = ("key string, id long, page_id long, url string, file string, offset long, length long, "
            "payload_bytes long, payload_digest string, record_type string, refers_to long")
_NAMES = [c.split()[0] for c in CAPTURES.split(", ")]


def url_key(url: str | None) -> str:
    """Sort key that keeps a domain's hosts together: com,example,www)/path; empty for a null url."""
    if url is None:
        return ""
    rest = url.split("://", 1)[-1].lower()
    cut = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    return ",".join(reversed(rest[:cut].split("."))) + ")" + rest[cut:]


def shared_path(spark: SparkSession, folder: str) -> str:
    """The folder with its file system named, as Spark resolves it, so tasks on any machine open the same one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().toString()


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record; a revisit names the capture that holds the payload and has none."""
    name = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page/{i}')}>"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", (url or "").translate({10: "%0A", 13: "%0D"})),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/octet-stream")]
    if refers_to is not None:
        head += [("WARC-Refers-To", name(refers_to)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
        payload = b""
    head.append(("Content-Length", str(len(payload))))
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + payload + b"\r\n\r\n", 6, mtime=0)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page (page_id, url, html) and return the captures table.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest page_id holds the payload and the others revisit it.  A null html is empty.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    full = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    full = full.withColumn("sha1", F.sha1("payload"))
    holder = full.groupBy("sha1").agg(F.max("page_id").alias("holder"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, holder in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                other = holder if holder is not None and holder != page_id and len(payload) >= least_bytes else None
                record = warc_record(page_id, url, payload, digest, other)
                out.write(record)
                rows.append((url_key(url), _NO_ID if page_id is None else page_id, page_id, url, name, at, len(record),
                             len(payload), digest, "response" if other is None else "revisit", other))
                at += len(record)
            if rows:
                yield _batch(rows)
        if out:
            out.close()

    joined = full.join(holder, "sha1").select("page_id", "url", "payload", "holder")
    return materialize(joined.mapInArrow(write, CAPTURES), pages.sparkSession, "captures")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if c.endswith("string") else pa.int64() for c in CAPTURES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_NAMES)


def write_index(captures: DataFrame, folder: str, files: int = 64, block_lines: int = 500) -> list[tuple[str, int, str]]:
    """Write the captures as sorted, compressed blocks; return (first key, first id, file) of each file.

    There are at most about ``files`` index files, which bounds the returned table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        name, out, at, directory, lines = f"{uuid.uuid4().hex}.idx", None, 0, [], []

        def flush() -> None:
            nonlocal at, lines
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            directory.append((lines[0][0], lines[0][1], at, len(block)))
            out.write(block)
            at, lines = at + len(block), []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                out = out or system.open_output_stream(f"{root}/{name}", compression=None)
                lines.append(row)
                if len(lines) == block_lines:
                    flush()
        if out:
            if lines:
                flush()
            block = zlib.compress(json.dumps(directory).encode())
            out.write(block + at.to_bytes(8, "big") + len(block).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_pydict({"key": [directory[0][0]], "id": pa.array([directory[0][1]], pa.int64()), "file": [name]})

    parts = (captures.repartitionByRange(files, "key", "id").sortWithinPartitions("key", "id")
             .mapInArrow(write, "key string, id long, file string"))
    return sorted(tuple(r) for r in materialize(parts, captures.sparkSession, "capture-index").collect())


class IndexReader:
    """Finds captures by bisection and byte-range reads."""

    def __init__(self, folder: str, files: list[tuple[str, int, str]]):
        self.system, self.root = _open(folder)
        self.files, self.starts = files, [(k, i) for k, i, _ in files]
        self.directory = lru_cache(8)(self._directory)
        self.block = lru_cache(8)(self._block)

    def _range(self, file: str, offset: int, length: int) -> bytes:
        with self.system.open_input_file(f"{self.root}/{file}") as f:
            f.seek(offset)
            return f.read(length)

    def _directory(self, file: str) -> list[tuple[str, int, int, int]]:
        with self.system.open_input_file(f"{self.root}/{file}") as f:
            size = f.size()
            f.seek(size - 16)
            at, length = (int.from_bytes(f.read(8), "big") for _ in range(2))
            f.seek(at)
            return [tuple(e) for e in json.loads(zlib.decompress(f.read(length)))]

    def _block(self, file: str, offset: int, length: int) -> list[list]:
        return [json.loads(line) for line in zlib.decompress(self._range(file, offset, length)).split(b"\n")]

    def find(self, key: str, page_id: int | None = None) -> Iterator[list]:
        """Captures of a url key, or only those of one id, in index order."""
        low = (key, _NO_ID if page_id is None else page_id)
        high = (key, 2 ** 63 if page_id is None else page_id)
        for _, _, file in self.files[max(bisect_left(self.starts, low) - 1, 0):bisect_right(self.starts, high)]:
            entries = self.directory(file)
            starts = [(e[0], e[1]) for e in entries]
            for _, _, offset, length in entries[max(bisect_left(starts, low) - 1, 0):bisect_right(starts, high)]:
                lines = self.block(file, offset, length)
                keys = [(x[0], x[1]) for x in lines]
                yield from lines[bisect_left(keys, low):bisect_right(keys, high)]


_RECORD = ("page_id long, record_id string, record_type string, refers_to_id string, header_digest string, "
           "digest string, bytes long, agrees boolean")


def look_up(requests: DataFrame, index_folder: str, files: list[tuple[str, int, str]], archive_folder: str) -> DataFrame:
    """Find requests (key, id) in the index, and read their records and the payloads these stand for.

    Returns per capture, all from the archives: page_id, payload_bytes and payload_digest (of
    the payload as read; a revisit's is its response's, read once), record_type, refers_to
    (the response's page_id) and intact: whether the payload is there, has the digest that
    the record states, and the record is the one that the index names.  Where a payload can't
    be read, its size is null and its digest the one stated.  A revisit's response must be
    among the requests.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IndexReader(index_folder, files)
        archive = IndexReader(archive_folder, [])
        names = [c.split()[0] for c in _RECORD.split(", ")]
        kinds = [{"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}[c.split()[1]] for c in _RECORD.split(", ")]
        for batch in batches:
            rows = []
            for key, i in zip(*(c.to_pylist() for c in batch.columns)):
                for line in index.find(key, i):
                    c = dict(zip(_NAMES, line))
                    try:
                        headers, payload = read_record(archive._range(c["file"], c["offset"], c["length"]))
                    except (OSError, EOFError, zlib.error):  # damaged: only the index knows of it
                        rows.append((c["page_id"], None, c["record_type"], None, c["payload_digest"], None, None, False))
                        continue
                    stated, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind == "response" else None
                    rows.append((c["page_id"], headers["WARC-Record-ID"], kind, headers.get("WARC-Refers-To"), stated, digest,
                                 len(payload), (kind, stated) == (c["record_type"], c["payload_digest"])))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    spark = requests.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = requests.select("key", "id").distinct().repartitionByRange(tasks, "key", "id").sortWithinPartitions("key", "id")
    records = materialize(spread.mapInArrow(run, _RECORD), spark, "records-read")
    responses = records.where("record_type = 'response'")
    held = responses.groupBy(F.col("record_id").alias("refers_to_id"), "header_digest").agg(
        F.min("page_id").alias("refers_to"), F.min("digest").alias("held_digest"), F.min("bytes").alias("held_bytes"))
    revisits = records.where("record_type != 'response'").join(held, ["refers_to_id", "header_digest"], "left")

    def result(rows: DataFrame, size: str, digest: str, refers_to: Column) -> DataFrame:
        good = F.col("agrees") & F.coalesce(F.col(digest) == F.col("header_digest"), F.lit(False))
        return rows.select("page_id", F.col(size).alias("payload_bytes"), F.coalesce(digest, "header_digest").alias("payload_digest"),
                           "record_type", refers_to.alias("refers_to"), good.alias("intact"))

    return result(responses, "bytes", "digest", F.lit(None).cast("long")).unionByName(
        result(revisits, "held_bytes", "held_digest", F.col("refers_to")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the captures, and read each back through the index."""
    prepare_corpus(spark)
    archive, index = (shared_path(spark, run_folder(spark, name)) for name in ("archive", "capture-index"))
    captures = write_archives(load(spark, data_dir, "pages"), archive)
    files = write_index(captures, index, files=64 + captures.count() // 1_000_000)
    return look_up(captures, index, files, archive)
