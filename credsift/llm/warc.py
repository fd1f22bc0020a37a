"""Web archives: writing pages, giving every record its own gzip member, and reading back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.llm.rows import keyed, stored
from credsift.sources.sinks import new_location

#: Uncompressed bytes after which a task begins another archive.
ARCHIVE_BYTES = 256 << 20

#: gzip's own quick setting: archives are written twice and read twice.
LEVEL = 2

_END = b"\r\n\r\n"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a location and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(kind: str, row: int, key: str, url: str, date: str, digest: str, size: int, payload: bytes, refers: str = "") -> bytes:
    """One archive record with the page's HTTP header; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = [f"WARC/1.1\r\nWARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{row}:{key}>",
            f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if refers:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers}>"]
    return b"".join(["\r\n".join(head).encode(), _END, http, payload, _END])


def read_record(stream: io.BufferedIOBase) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record's fields, HTTP header and payload; nothing at the end."""
    if not stream.readline():
        return None
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    block = stream.read(int(fields["content-length"]))
    if stream.read(4) != _END:
        raise ValueError(f"{fields.get('warc-record-id')}: the record is cut short")
    http, _, payload = block.partition(_END)
    return fields, http, payload


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes ``(row, id, url, text)`` to archives that are one gzip stream each.

    Each task streams its rows to files of its own name under ``folder`` and
    returns ``(archive, nth, row, id, bytes, digest)``; files of a task that
    was lost or ran twice are in no returned row."""
    schema = pa.schema([("archive", pa.string()), ("nth", pa.int64()), ("row", pa.int64()),
                        ("id", pa.string()), ("bytes", pa.int64()), ("digest", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        out, packer, name, nth, written = None, None, "", 0, 0
        for batch in batches:
            rows = []
            for row, key, url, text in zip(*(batch.column(c).to_pylist() for c in ("row", "id", "url", "text")), strict=True):
                if out is None or written >= archive_bytes:
                    if out is not None:
                        out.write(packer.flush())
                        out.close()
                    name, nth, written = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out, packer = store.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=31)
                payload = text.encode()
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                key = "" if key is None else quote(key, safe="")
                data = record("response", row, key, quote(url or "", safe=":/?#[]@!$&'()*+,;=%"), date, digest, len(payload), payload)
                out.write(packer.compress(data))
                rows.append((name, nth, row, key, len(payload), digest))
                nth, written = nth + 1, written + len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
        if out is not None:
            out.write(packer.flush())
            out.close()

    return pages.mapInArrow(write, "archive string, nth long, row long, id string, bytes long, digest string")


def give_members(records: DataFrame, source: str, folder: str) -> DataFrame:
    """Rewrites archives so that every record is a gzip member of its own.

    Inflates each file once as a stream, holding one record at a time.
    Records with a ``refers`` value lose their payload and become revisits.
    Beside each new archive lies an index with a line for each record: where
    its member begins, its length and its id.  Returns ``(archive)``, the new
    archives' names; ``records`` has ``(archive, nth, refers)``."""

    def rewrite(group: pa.Table) -> pa.Table:
        refers = dict(zip(group.column("nth").to_pylist(), group.column("refers").to_pylist(), strict=True))
        store, old = _store(source)
        _, base = _store(folder)
        store.create_dir(base, recursive=True)
        name, at, nth, lines = f"{uuid.uuid4().hex}.warc.gz", 0, 0, []
        with store.open_input_stream(f"{old}/{group.column('archive')[0]}", compression=None) as raw, \
                store.open_output_stream(f"{base}/{name}", compression=None) as out:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20)
            while found := read_record(stream):
                fields, _, payload = found
                _, _, row, key = fields["warc-record-id"].strip("<>").split(":", 3)
                to = refers.get(nth)
                data = record("revisit" if to else "response", int(row), key, fields["warc-target-uri"], fields["warc-date"],
                              fields["warc-payload-digest"].removeprefix("sha1:"), len(payload), b"" if to else payload, to or "")
                packer = zlib.compressobj(LEVEL, wbits=31)
                member = packer.compress(data) + packer.flush()
                out.write(member)
                lines.append(f"{at} {len(member)} {row}:{key}\n")
                at, nth = at + len(member), nth + 1
        with store.open_output_stream(f"{base}/{name}.idx", compression=None) as out:
            out.write("".join(lines).encode())
        return pa.table({"archive": [name]})

    return records.groupBy("archive").applyInArrow(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named archives, each read alone through the index.

    ``payload_digest`` and ``payload_bytes`` of a response are taken from the
    payload itself, those of a revisit from its headers."""
    schema = "id string, payload_bytes long, payload_digest string, record_type string, refers_to string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for name in (x for b in batches for x in b.column("archive").to_pylist()):
            with store.open_input_stream(f"{base}/{name}.idx", compression=None) as f:
                index = [line.split(b" ", 2) for line in f.read().splitlines()]
            rows = []
            with store.open_input_file(f"{base}/{name}") as f:
                for at, length, _ in index:
                    f.seek(int(at))
                    fields, http, payload = read_record(io.BytesIO(gzip.decompress(f.read(int(length)))))
                    key = lambda field: unquote(fields[field].strip("<>").split(":", 3)[3]) or None
                    if fields["warc-type"] == "response":
                        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        rows.append((key("warc-record-id"), len(payload), digest, "response", None))
                    else:
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        rows.append((key("warc-record-id"), size, digest, "revisit", key("warc-refers-to")))
            kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
            names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    return archives.mapInArrow(read, schema)


def archive_pages(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  least_bytes: int = 0) -> DataFrame:
    """Writes every page to web archives, normalises them and reads them back.

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    smallest id (null last) is kept whole and the others are revisits of it.
    Null html is an empty payload, a null url an empty address.  Every row
    gives one record, repeated rows included."""
    spark = df.sparkSession
    kind = df.schema[id_col].dataType
    pages = keyed(df.withColumn("_url", F.col(url_col).cast("string")), id_col, html_col, "_url").select(
        "row", F.col("id").cast("string").alias("id"), F.col("_url").alias("url"), "text")
    whole, members = new_location(spark, "archives"), new_location(spark, "members")
    written = stored(write_archives(pages, whole, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), "records")
    order = F.struct((F.col("id") == "").alias("unknown"), F.col("id").try_cast(kind).alias("key"), F.col("row"), F.col("id"))
    first = written.filter(F.col("bytes") >= least_bytes).groupBy("digest", "bytes").agg(
        F.min(order).alias("first"), F.count("*").alias("n")).filter("n > 1")
    revisits = written.join(first, ["digest", "bytes"], "left").select("archive", "nth", F.when(
        F.col("first.row") != F.col("row"), F.concat_ws(":", "first.row", "first.id")).alias("refers"))
    # The lists are tiny beside the archives that they stand for, so the number of tasks is named.
    tasks = written.select("archive").distinct().count() or 1
    archives = stored(give_members(revisits.repartition(tasks, "archive"), whole, members), "members").repartition(tasks, "archive")
    return read_archives(archives, members).select(
        F.col("id").cast(kind).alias(id_col), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))
