"""WARC archives of web pages with a two-level capture index.

``write_archive`` writes one record per page into gzip-compressed WARC files (each record a member of its own) and indexes
them: captures are sorted by their reversed-host URL key and written as compressed blocks of lines; a sparse directory keeps
the first key of each block.  ``read_captures`` finds captures through the index: a binary search in the directory, one range
read for the block, another search in the block, and a range read of the record.

Of pages with equal payloads, the one with the largest id is stored (``response``); the others refer to it (``revisit``).

Defined cases: a null html is an empty payload, a null URL an empty one.  Rows that repeat an id and its payload are all
``response`` if that id is the largest.  An empty table gives an archive without records.
"""

from __future__ import annotations

import base64
import bisect
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.llm.shared_arrays import place
from storeledger.session import new_run_folder

BLOCK_LINES = 2000
CAPTURE_TIME = "2024-01-01T00:00:00Z"
_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: str, page_id: int | None, sha1: str) -> str:
    """Sort key of a capture: the host's parts from right to left, then the rest of the URL, the page and its payload's digest."""
    rest = url.split("://", 1)[-1]
    host, slash, path = rest.partition("/")
    name = "" if page_id is None else f"{page_id + 2**63:020d}"
    key = ",".join(reversed(host.lower().split("."))) + ")" + slash + path
    return key.replace("\n", "%0A").replace("\t", "%09").replace(" ", "%20") + " " + name + " " + sha1


def _record(kind: str, url: str, page_id, digest: str, refers_to, payload: bytes) -> bytes:
    clean = url.replace("\r", "%0D").replace("\n", "%0A")
    body = _HEADER + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {clean}')}>",
             f"WARC-Date: {CAPTURE_TIME}", f"WARC-Target-URI: {clean}", f"WARC-Payload-Digest: sha1:{digest}",
             f"X-Page-Id: {'' if page_id is None else page_id}", "Content-Type: application/http; msgtype=response"]
    if kind == "revisit":
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"X-Refers-To-Page-Id: {refers_to}"]
    lines += [f"X-Payload-Length: {len(payload)}", f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The named fields of a record, and its payload (without the HTTP header)."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _gzip(data: bytes) -> bytes:
    squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
    return squeeze.compress(data) + squeeze.flush()


def write_archive(pages: DataFrame, folder: str | None = None) -> str:
    """Write ``pages`` (page_id long, url, html) and their index; returns the archive's folder."""
    spark = pages.sparkSession
    folder = folder or new_run_folder(spark, "web-archive")
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("sha1", F.sha1(F.col("html").cast("binary")))
    stored = pages.groupBy("sha1").agg(F.max("page_id").alias("stored_id"))

    def write(batches):
        system, path = place(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            lines = []
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(f"{path}/records", recursive=True)
                    out = system.open_output_stream(f"{path}/records/{name}", compression=None)
                kind = "response" if row["page_id"] == row["stored_id"] else "revisit"
                digest = base64.b32encode(bytes.fromhex(row["sha1"])).decode()
                data = _gzip(_record(kind, row["url"], row["page_id"], digest, row["stored_id"], row["html"].encode()))
                out.write(data)
                lines.append({"key": url_key(row["url"], row["page_id"], row["sha1"]), "file": name, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pylist(lines, CAPTURES)
        if out is not None:
            out.close()

    def index(batches):
        """Sorted captures to blocks; gives one directory row for each."""
        system, path = place(folder)
        name, out, offset, held = f"{uuid.uuid4().hex}.idx", None, 0, []

        def block():
            nonlocal out, offset
            if out is None:
                system.create_dir(f"{path}/index", recursive=True)
                out = system.open_output_stream(f"{path}/index/{name}", compression=None)
            data = zlib.compress("\n".join("\t".join(map(str, row.values())) for row in held).encode())
            out.write(data)
            offset += len(data)
            return pa.RecordBatch.from_pylist([{"key": held[0]["key"], "file": name, "offset": offset - len(data),
                                                "length": len(data)}], CAPTURES)

        for batch in batches:
            for row in batch.to_pylist():
                held.append(row)
                if len(held) == BLOCK_LINES:
                    yield block()
                    held = []
        if held:
            yield block()
        if out is not None:
            out.close()

    kind = "key string, file string, offset long, length long"
    # Captures are stored before they are sorted: sorting by ranges reads them twice, and they must not be written again.
    pages.join(stored, "sha1").select("page_id", "url", "html", "sha1", "stored_id").mapInArrow(write, kind).write.parquet(f"{folder}/captures")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (spark.read.parquet(f"{folder}/captures").repartitionByRange(parts, "key").sortWithinPartitions("key")
     .mapInArrow(index, kind).write.parquet(f"{folder}/directory"))
    return folder


CAPTURES = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
RESULT = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                    ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """Look the captures of ``wanted`` (page_id, url, html) up in the index and read their records.

    Gives page_id, url, record_type, payload_digest, payload_bytes (of the full payload), refers_to (the page that holds a
    revisit's payload) and payload (null for revisits).  Captures that aren't in the archive are left out.
    """
    spark = wanted.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def read(batches):
        import pyarrow.parquet as pq

        system, path = place(folder)
        directory, blocks, first, opened = None, [], [], {}
        current, keys, lines = None, [], []

        def part(name: str, offset: int, length: int) -> bytes:
            if name not in opened:
                if len(opened) > 64:
                    opened.pop(next(iter(opened))).close()
                opened[name] = system.open_input_file(f"{path}/{name}")
            return opened[name].read_at(length, offset)

        for batch in batches:
            if directory is None:
                directory = pq.read_table(f"{path}/directory", filesystem=system).sort_by("key")
                blocks, first = directory.to_pylist(), directory["key"].to_pylist()
            out = []
            for page_id, url, sha1 in zip(*(batch[name].to_pylist() for name in ("page_id", "url", "sha1"))):
                key = url_key(url or "", page_id, sha1)
                at = bisect.bisect_right(first, key) - 1
                if at < 0:
                    continue
                if at != current:
                    b = blocks[at]
                    lines = [x.split("\t") for x in zlib.decompress(part(f"index/{b['file']}", b["offset"], b["length"])).decode().split("\n")]
                    current, keys = at, [x[0] for x in lines]
                spot = bisect.bisect_left(keys, key)
                if spot < len(keys) and keys[spot] == key:
                    _, name, offset, length = lines[spot]
                    fields, payload = parse_record(zlib.decompress(part(f"records/{name}", int(offset), int(length)), 31))
                    visit = fields["WARC-Type"] == "revisit"
                    out.append({"page_id": page_id, "url": url, "record_type": fields["WARC-Type"],
                                "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                                "payload_bytes": int(fields["X-Payload-Length"]) if visit else len(payload),
                                "refers_to": int(fields["X-Refers-To-Page-Id"]) if visit else None, "payload": None if visit else payload})
            yield pa.RecordBatch.from_pylist(out, RESULT)

    # Neighbours in the index are asked for together, so that a block is read once by most tasks.
    host = F.reverse(F.split(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[^/]*://)?([^/]*)", 1), r"\."))
    sha1 = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1")
    return (wanted.select("page_id", "url", sha1).repartitionByRange(parts, host, "url", "page_id", "sha1")
            .sortWithinPartitions(host, "url", "page_id", "sha1")
            .mapInArrow(read, "page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
                              "refers_to long, payload binary"))
