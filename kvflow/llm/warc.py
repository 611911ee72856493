"""Web archives compressed with Zstandard: one frame per record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; each WARC
record after it is a frame of its own. Pages whose payload another page has
already are written as revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvflow.llm.common import stored
from kvflow.session import new_work_dir

DICTIONARY_FRAME = 0x184D2A5D
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 64 << 10
TRAINING_PAGES, TRAINING_PAGE_BYTES = 500, 64 << 10  # the dictionary is trained on so many pages of up to this size
ARCHIVE_BYTES = 256 << 20  # uncompressed, after which a new archive starts
LEAST_REVISIT_BYTES = 100
READ_BYTES = 1 << 20
PAGE_URN = "urn:page:"
NEEDED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
)


def record_bytes(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str
) -> bytes:
    """One WARC record of an HTTP response, or of a revisit with its HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = f"{PAGE_URN}{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=punctuation)
    if refers_to is not None:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<{PAGE_URN}{refers_to}>"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes, encoding: str = "utf-8") -> dict[str, str]:
    lines = head.decode(encoding, "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(urn: str) -> int | None:
    name = urn.strip("<>")
    return int(name.removeprefix(PAGE_URN)) if name.startswith(PAGE_URN) else None


def _unchunked(body: bytes) -> bytes:
    """The content of an HTTP body in chunks; ValueError if they don't add up."""
    parts, at = [], 0
    while True:
        line, gap, _ = body[at : at + 100].partition(b"\r\n")
        size = int(line.split(b";")[0], 16) if gap else -1
        at += len(line) + 2
        if size < 0 or len(body) < at + size:
            raise ValueError("the payload ends within a chunk")
        if not size:
            return b"".join(parts)
        parts.append(body[at : at + size])
        at += size + 2


def _fits(digest: str, data: bytes) -> bool:
    """Whether `data` has this digest, in hex or base 32. Unknown methods aren't checked."""
    method, _, value = digest.partition(":")
    method = method.lower().replace("-", "")
    if method not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(method, data).digest()
    return value.lower() == found.hex() or value.upper().rstrip("=") == base64.b32encode(found).decode().rstrip("=")


def _http_payload(block: bytes, fields: dict[str, str]) -> tuple[int, bytes]:
    """The payload of an HTTP message, out of its chunks, and its length as the header has it."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        raise ValueError("record without an HTTP header")
    http = _fields(head, "latin-1")
    if fields["warc-type"] == "revisit":
        if body:
            raise ValueError("revisit with a payload")
        return int(http.get("content-length", 0)), body
    payload = body
    if "chunked" in http.get("transfer-encoding", "").lower():
        payload = _unchunked(body)
    elif "content-length" in http and int(http["content-length"]) != len(body) and "warc-truncated" not in fields:
        raise ValueError("the payload differs from its length")
    digest = fields.get("warc-payload-digest", "")
    if not _fits(digest, payload) and not _fits(digest, body):  # some writers digest the chunks
        raise ValueError("the payload differs from its digest")
    return len(payload), payload


def parse_record(data: bytes) -> tuple:
    """The columns of RECORD_SCHEMA from one record; ValueError if it is not sound.

    Records other than HTTP responses and revisits, such as `warcinfo`, `request` and
    `metadata`, have their whole content as payload.
    """
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    fields = _fields(head)
    missing = [name for name in NEEDED if name.lower() not in fields]
    if missing:
        raise ValueError(f"record without {', '.join(missing)}")
    block = rest[: int(fields["content-length"])]
    if rest[len(block) :] != b"\r\n\r\n" or len(block) != int(fields["content-length"]):
        raise ValueError("the record's length differs from its Content-Length")
    if not _fits(fields.get("warc-block-digest", ""), block):
        raise ValueError("the record differs from its digest")
    kind = fields["warc-type"]
    if kind == "revisit" or kind == "response" and fields.get("content-type", "").startswith("application/http"):
        size, payload = _http_payload(block, fields)
    else:
        size, payload = len(block), block
    if kind == "revisit":
        digest, refers_to, body = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, _page(fields.get("warc-refers-to", "")), None
    else:
        digest, refers_to, body = hashlib.sha256(payload).hexdigest(), None, payload
    return _page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, refers_to, size, digest, body


def read_frames(stream) -> Iterator[bytes]:
    """The content of each frame of an archive, read in parts."""
    import zstandard

    data = stream.read(READ_BYTES)

    def fill(n: int) -> None:
        nonlocal data
        while len(data) < n and (more := stream.read(max(READ_BYTES, n - len(data)))):
            data += more

    decompressor = zstandard.ZstdDecompressor()
    first = True
    while True:
        fill(8)
        if not data:
            return
        if len(data) < 8:
            raise ValueError("the archive ends within a frame")
        magic, size = struct.unpack("<II", data[:8])
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            fill(8 + size)
            if len(data) < 8 + size:
                raise ValueError("the archive ends within a frame")
            if first and magic == DICTIONARY_FRAME:
                known = data[8 : 8 + size]
                if known.startswith(ZSTD_MAGIC):  # the dictionary may itself be compressed
                    known = zstandard.ZstdDecompressor().decompressobj().decompress(known)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
            data = data[8 + size :]
            first = False
            continue
        first = False
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            data = stream.read(READ_BYTES)
            if not data:
                raise ValueError("the archive ends within a frame")
        yield b"".join(parts)


def train_dictionary(pages: DataFrame, html: str) -> bytes:
    """A compression dictionary from a bounded sample of pages; empty if they are too few."""
    import zstandard

    small = pages.where(F.octet_length(html).between(1, TRAINING_PAGE_BYTES)).select(F.encode(html, "UTF-8").alias("payload"))
    samples = [bytes(r["payload"]) for r in small.limit(TRAINING_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:  # too little text to train on
        return b""


def _open_folder(folder: str):
    from pyarrow import fs

    if folder.startswith("file:") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str | None = None, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for every page; returns `path, records` of each archive.

    `folder` must be reachable by all executors; by default it is a new one in
    the cluster's shared folder. The payload is the html in UTF-8, empty for
    null. Among payloads of LEAST_REVISIT_BYTES or more that are equal, the page
    with the smallest key is the response and the others revisit it. Pages
    without a key get a random record name. Tasks that are repeated write new
    files, and only files in the returned table count.
    """
    folder = folder or new_work_dir(pages.sparkSession, "archives")
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages, html))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        import pyarrow as pa
        import zstandard

        known = dictionary.value
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(known) if known else None)
        filesystem, base = _open_folder(folder)
        stream, path, size, count = None, "", 0, 0
        done = []
        for batch in batches:
            for page_id, target, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if stream is None or size >= ARCHIVE_BYTES:
                    if stream:
                        stream.close()
                        done.append((path, count))
                    path, size, count = f"{base.rstrip('/')}/{uuid.uuid4().hex}.warc.zst", 0, 0
                    stream = filesystem.open_output_stream(path, compression=None)
                    if known:
                        stream.write(struct.pack("<II", DICTIONARY_FRAME, len(known)) + known)
                record = record_bytes(page_id, target, payload, digest, refers_to, date)
                stream.write(compressor.compress(record))
                size, count = size + len(record), count + 1
        if stream:
            stream.close()
            done.append((path, count))
        names = [f"{folder.rstrip('/')}/{p.rpartition('/')[2]}" for p, _ in done]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "records"])

    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    long_enough = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    firsts = long_enough.groupBy(F.col("digest").alias("known")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts.where("n > 1 AND first IS NOT NULL").select("known", "first"), "repeated-payloads")
    rows = rows.join(firsts, F.col("digest") == F.col("known"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    written = rows.select("page_id", "url", "payload", "digest", refers_to.alias("refers_to")).mapInArrow(write, "path string, records long")
    return stored(written, "archive-list")


def read_archives(archives: DataFrame, payloads: bool = False) -> DataFrame:
    """All records of the archives whose `path` is listed, as RECORD_SCHEMA.

    Every record is checked: its header fields, its length, and the length and
    digests of its payload as far as given. `page_id` is null for records that
    `write_archives` didn't write, `payload_digest` is SHA-256 (for revisits, what their header
    gives), and `payload` is null for revisits, and for all records unless `payloads` is true.
    """

    def read(batches):
        import pyarrow as pa

        names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                filesystem, name = _open_folder(path)
                rows, size = [], 0
                with filesystem.open_input_stream(name, compression=None) as stream:
                    for number, record in enumerate(read_frames(stream)):
                        try:
                            *columns, payload = parse_record(record)
                        except ValueError as error:
                            raise ValueError(f"{path}, record {number}: {error}") from error
                        rows.append((*columns, payload if payloads else None))
                        size += len(record) if payloads else 200
                        if size > 16 << 20:
                            yield table(rows)
                            rows, size = [], 0
                if rows:
                    yield table(rows)

    paths = archives.select("path")
    files = max(1, archives.count())
    return paths.repartition(files).mapInArrow(read, RECORD_SCHEMA)
