"""Raw logger files as the sites deliver them: plain text files and zip archives of them.

A growing file is delivered again and again under one path, so only its latest readable delivery
counts. Files are opened and cut into lines by the task that holds them, a chunk at a time.
"""

from __future__ import annotations

import codecs
import io
import zipfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE = ".zip"
CHUNK_BYTES = 1 << 20
BATCH_LINES = 10_000

Opener = Callable[[], io.BufferedIOBase]


def _chunks(open_file: Opener) -> Iterator[bytes]:
    """Contents of a file without its zero bytes."""
    with open_file() as file:
        while chunk := file.read(CHUNK_BYTES):
            yield chunk.replace(b"\0", b"")


def _is_utf8(open_file: Opener) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for chunk in _chunks(open_file):
            decoder.decode(chunk)
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return False
    return True


def text_lines(open_file: Opener) -> Iterator[str]:
    """Lines of a file without their ends (LF, CR LF or CR), in UTF-8 or else ISO-8859-1.

    Text after the last line end is a line unless it is empty.
    """
    encoding = "utf-8" if _is_utf8(open_file) else "iso-8859-1"
    decoder = io.IncrementalNewlineDecoder(codecs.getincrementaldecoder(encoding)(), translate=True)
    rest: list[str] = []
    for chunk in _chunks(open_file):
        first, *others = decoder.decode(chunk).split("\n")
        rest.append(first)
        if others:
            yield "".join(rest)
            yield from others[:-1]
            rest = [others[-1]]
    *lines, last = ("".join(rest) + decoder.decode(b"", final=True)).split("\n")
    yield from lines
    if last:
        yield last


def _files(path: str, content: bytes) -> Iterator[tuple[str, Opener]]:
    """The logger files in a delivery: itself, or the members in the root of its archive."""
    if not path.endswith(ARCHIVE):
        yield path, lambda: io.BytesIO(content)
        return
    archive = zipfile.ZipFile(io.BytesIO(content))
    for name in dict.fromkeys(archive.namelist()):
        if "/" not in name:
            yield f"{path}/{name}", lambda name=name: archive.open(name)


def _archive_fault(content: bytes) -> str | None:
    """Why an archive cannot be read in full; every member is read to its end."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for member in archive.infolist():
                with archive.open(member) as file:
                    while file.read(CHUNK_BYTES):
                        pass
    # Damaged archives raise errors of many kinds: of the archive, of each compression, of encryption.
    except Exception as error:
        return f"unreadable archive: {error or type(error).__name__}"
    return None


def rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries without content and archives that cannot be read in full, with the ``reason``."""

    def faults(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = [_archive_fault(content.as_py()) for content in batch.column("content")]
            yield batch.drop_columns("content").append_column("reason", pa.array(reasons, pa.string()))

    about = ["delivery_id", "path", "site_id"]
    archives = deliveries.where(F.col("path").endswith(ARCHIVE) & F.col("content").isNotNull()).select(*about, "content")
    unreadable = archives.mapInArrow(faults, "delivery_id bigint, path string, site_id string, reason string").where("reason is not null")
    return deliveries.where("content is null").select(*about, F.lit("no content").alias("reason")).unionByName(unreadable)


def delivered_lines(deliveries: DataFrame, rejected: DataFrame) -> DataFrame:
    """Numbered lines of each path's latest delivery that is not ``rejected``.

    Of deliveries that arrived together the one with the greatest ``delivery_id`` counts. A member
    of an archive is a file below the archive's path; members in folders are older copies and left
    out. Returns ``file``, ``line_no`` (from 0), ``site_id`` and ``line``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(file: str, first: int, site: str, lines: list[str]) -> pa.RecordBatch:
            n = len(lines)
            return pa.RecordBatch.from_arrays(
                [pa.array([file] * n), pa.array(range(first, first + n), pa.int64()), pa.array([site] * n), pa.array(lines, pa.string())],
                names=["file", "line_no", "site_id", "line"])

        for batch in batches:
            for path, site, content in zip(*(batch.column(name) for name in ("path", "site_id", "content"))):
                for file, open_file in _files(path.as_py(), content.as_py()):
                    first, lines = 0, []
                    for line in text_lines(open_file):
                        lines.append(line)
                        if len(lines) == BATCH_LINES:
                            yield batch_of(file, first, site.as_py(), lines)
                            first, lines = first + BATCH_LINES, []
                    if lines:
                        yield batch_of(file, first, site.as_py(), lines)

    usable = deliveries.select("delivery_id", "path", "arrived_at").join(rejected, "delivery_id", "left_anti")
    latest = usable.groupBy("path").agg(F.max(F.struct("arrived_at", "delivery_id"))["delivery_id"].alias("delivery_id"))
    return deliveries.join(latest.select("delivery_id"), "delivery_id", "left_semi").select("path", "site_id", "content") \
        .mapInArrow(run, "file string, line_no bigint, site_id string, line string")
