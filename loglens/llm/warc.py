"""WARC archives: a writer that stores equal payloads once, and a reader that
goes on after damage."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, takewhile
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.files import filesystem, write_file
from loglens.llm.tokens import slices
from loglens.session import materialize, new_path

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/"
VERSION_LINE = re.compile(rb"WARC/\d{1,3}\.\d{1,3}\r\n")
LONGEST = len(b"WARC/000.000\r\n")
#: Where a member or a record may begin.
CANDIDATE = re.compile(rb"\x1f\x8b\x08|" + VERSION_LINE.pattern)
CHUNK, STEP = 1 << 20, 1 << 16
#: What a member holds is kept on disk beyond this size.
IN_MEMORY = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record with its HTTP headers. With ``refers_to`` it is a revisit,
    whose headers describe the payload that stands in the other record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(uri or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    least_bytes: int = 0,
    file_bytes: int = 32 << 20,
    date: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write every page as a record of a ``.warc.gz`` file under ``folder``, one
    gzip member each, and return the list of files (``path``, ``records``).

    Of pages with equal payloads of at least ``least_bytes``, the one with the
    largest id holds the payload and the others refer to it. A null payload is
    empty, and a null id smaller than any other; of rows that repeat an id, all
    or none hold the payload. Files are cut at about ``file_bytes``. An empty
    table gives no files.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    selected = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload")
    ).withColumn("sha1", F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload")))
    repeated = selected.groupBy("sha1").agg(F.max("page_id").alias("holder"), F.count("*").alias("pages")).where("pages > 1 and sha1 is not null")
    repeated = materialize(repeated.drop("pages"), new_path(pages.sparkSession, "equal-payloads"))
    joined = selected.join(repeated, "sha1", "left").select("page_id", "url", "payload", "holder")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, members, size = TaskContext.get().partitionId(), 0, [], 0

        def archive() -> pa.RecordBatch:
            path = write_file(folder, f"pages-{part:06d}-{number:04d}", ".warc.gz", b"".join(members))
            return pa.RecordBatch.from_pylist([{"path": path, "records": len(members)}])

        for batch in slices(batches, "payload"):
            for page, url, text, holder in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                name = f"urn:page:{'' if page is None else page}"
                refers_to = f"urn:page:{holder}" if holder is not None and holder != page else None
                members.append(gzip.compress(record(name, url, stamp, text.encode(), refers_to), 4, mtime=0))
                size += len(members[-1])
                if size >= file_bytes:
                    yield archive()
                    number, members, size = number + 1, [], 0
        if members:
            yield archive()

    return materialize(joined.mapInArrow(run, "path string, records long"), f"{folder}/files")


class Damage(Exception):
    """Why no record can be read at a place."""


class Source:
    """Reads an archive, or what a member of it holds, in chunks."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self.size = file, size
        self._start, self._data = 0, b""

    def read(self, start: int, length: int) -> bytes:
        length = min(length, self.size - start)
        if not (self._start <= start and start + length <= self._start + len(self._data)):
            self._file.seek(start)
            self._start, self._data = start, self._file.read(min(max(length, CHUNK), self.size - start))
        return self._data[start - self._start : start - self._start + length]

    def find(self, pattern: re.Pattern[bytes], start: int) -> int:
        """Where the next match of a candidate pattern begins."""
        while start < self.size:
            chunk = self.read(start, CHUNK)
            if found := pattern.search(chunk):
                return start + found.start()
            start += max(1, len(chunk) - LONGEST + 1) if start + len(chunk) < self.size else len(chunk)
        return self.size

    def unpack(self, start: int) -> tuple[Source, int, str | None]:
        """What a member holds, as far as it can be decompressed; where it ends;
        and what is wrong with it. Large contents are kept on disk."""
        content, stream, at, step, problem = SpooledTemporaryFile(IN_MEMORY), zlib.decompressobj(31), start, STEP, None
        while not stream.eof:
            if at >= self.size:
                problem = "member is cut off"
                break
            before, chunk = stream.copy(), self.read(at, step)
            try:
                content.write(stream.decompress(chunk))
            except zlib.error:
                if step == 1:
                    problem = "member fails its check"
                    break
                # The error took the good part of the chunk with it: once more, byte by byte.
                stream, step = before, 1
                continue
            at += len(chunk) - len(stream.unused_data)
        return Source(content, content.tell()), at, problem

    def packed_end(self, start: int, length: int) -> int:
        """Where the bytes end that hold the first ``length`` bytes of a member's content."""
        stream, at, step = zlib.decompressobj(31), start, STEP
        while length > 0:
            before = stream.copy() if step > 1 else stream
            try:
                size = len(stream.decompress(self.read(at, step)))
            except zlib.error:
                size = length
            if step > 1 and size >= length:
                stream, step = before, 1
            else:
                length, at = length - size, at + step
        return at


def _fields(head: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(source: Source, start: int, doubt: str | None = None) -> tuple[list[dict], int, None]:
    """The record that begins at a place, as ``walk`` wants it. ``doubt`` becomes
    its ``problem`` if it has no digest to dispel it."""
    if source.read(start, 5) != VERSION:
        raise Damage("no version line")
    size = STEP
    while not (head := source.read(start, size).partition(b"\r\n\r\n"))[1] and start + size < source.size:
        size *= 2
    fields = _fields(head[0])
    length = fields.get("content-length", "")
    if not head[1] or not re.fullmatch(r"\d{1,15}", length):
        raise Damage("header is damaged")
    begin = start + len(head[0]) + 4
    end = begin + int(length)
    if end + 4 > source.size or source.read(end, 4) != b"\r\n\r\n":
        raise Damage("record has another length")
    block = source.read(begin, end - begin)
    said = fields.get("warc-block-digest", "")
    if (checked := said.startswith("sha1:")) and said[5:] != digest(block):
        raise Damage("block fails its digest")
    http, parted, payload = block.partition(b"\r\n\r\n") if fields.get("content-type", "").startswith("application/http") else (b"", b"", block)
    result = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "target_uri": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }
    if result["record_type"] == "revisit":
        full = _fields(http).get("content-length", "")
        said = fields.get("warc-payload-digest", "")
        result |= {"payload": None, "payload_bytes": int(full) if full.isdigit() else None, "payload_digest": said.rpartition(":")[2] or None}
    if doubt and not checked:
        result["problem"] = doubt
    return [result], end + 4, None


def walk(source: Source, records_at: Callable, pattern: re.Pattern[bytes]) -> Iterator[tuple[int, int, dict]]:
    """Begin, end and row of every readable record in order, and a row with only
    ``problem`` for every run of bytes between them that belongs to none.

    ``records_at`` gives the records at a place, where they end, and what is
    wrong with the bytes that follow, if that is known.
    """
    at, gap, problem = 0, None, None
    while at < source.size:
        try:
            rows, end, damage = records_at(at)
        except Damage as error:
            rows, end, damage = (), at, str(error)
        if end > at:
            if gap is not None:
                yield gap, at, {"problem": problem}
                gap = None
            yield from ((at, end, row) for row in rows)
        if damage is None:
            at = end
            continue
        if gap is None:
            gap, problem = end, damage
        at = source.find(pattern, max(end, at + 1))
    if gap is not None:
        yield gap, source.size, {"problem": problem}


def member_records(archive: Source, start: int) -> tuple[Iterator[dict], int, str | None]:
    """The records of a member and the gaps between them, as ``walk`` wants them."""
    content, end, damage = archive.unpack(start)

    def found() -> Iterator[tuple[int, int, dict]]:
        return walk(content, lambda at: parse(content, at, damage), VERSION_LINE)

    if damage:
        # Whatever follows the last whole record may belong to another member.
        whole = max((stop for _, stop, row in found() if "record_id" in row), default=0)
        if not whole:
            raise Damage(damage)
        end = archive.packed_end(start, whole)
        parts = takewhile(lambda part: part[0] < whole, found())
    else:
        parts = found()
        first = next(parts, None)
        if first and "record_id" not in first[2] and first[1] == content.size:
            raise Damage(first[2]["problem"])
        parts = chain([first] if first else [], parts)

    def rows() -> Iterator[dict]:
        for begin, stop, row in parts:
            yield row if "record_id" in row else {"problem": f"{row['problem']} (bytes {begin} to {stop} of the member's content)"}

    return rows(), end, damage


def salvage(path: str) -> Iterator[dict]:
    """All readable records of an archive in order, and a row with ``problem``
    for every run of bytes between them that belongs to none."""
    system, local = filesystem(path)
    file = system.open_input_file(local)
    archive = Source(file, file.size())

    def records_at(at: int) -> tuple[Iterable[dict], int, str | None]:
        if archive.read(at, 3) == MEMBER:
            return member_records(archive, at)
        return parse(archive, at)

    for begin, end, row in walk(archive, records_at, CANDIDATE):
        yield {"path": path, "offset": begin, "length": end - begin} | row


SCHEMA = pa.schema(
    [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()), ("record_id", pa.string())]
    + [("refers_to", pa.string()), ("target_uri", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64())]
    + [("payload_digest", pa.string()), ("problem", pa.string())]
)


def read_archives(files: DataFrame) -> DataFrame:
    """The records of all archives that column ``path`` of ``files`` names, plain
    or compressed, one task reading each file in order.

    A record is checked by its member's checksum, its length and its digest. If
    a check fails, the reader looks for the next member or version line from
    which a whole record can be read. The bytes between are one row with only
    ``path``, ``offset``, ``length`` and ``problem``, the first check that failed.

    A member can hold many records, which all have its ``offset`` and ``length``.
    Of a damaged one, all whole records are read, and gaps between them are rows
    too. A record without a digest, in a member whose checksum does not confirm
    it, has a ``problem`` besides its other columns.

    For a revisit, ``payload`` is null, and ``payload_bytes`` and
    ``payload_digest`` are those of the payload it refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, size = [], 0
                for row in salvage(path):
                    rows.append(row)
                    size += len(row.get("payload") or b"")
                    if size > 4 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    columns = "path string, offset long, length long, record_type string, record_id string, refers_to string, target_uri string"
    # With a number, the few small rows aren't gathered into one task again.
    return files.select("path").repartition(max(1, files.count())).mapInArrow(run, f"{columns}, payload binary, payload_bytes long, payload_digest string, problem string")
