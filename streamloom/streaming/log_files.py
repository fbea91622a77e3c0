"""A streaming source for lines of log files, as they lie on storage.

``follow`` mode reads what is appended to growing files.  ``finished`` mode reads
files that no longer change, where the end of a file also ends its last line.

The source's offset maps each file to the byte position up to which it has been
read, and always lies behind a line's terminator, so a partial line is never
emitted and a stopped query resumes exactly there.  A file is known by its inode
and a checksum of its first line, not by its name: when ``app.log`` is rotated to
``app.log.1``, the rest of it is still read, and the new ``app.log`` starts at zero.

Large files are read in ranges by many tasks.  A line belongs to the range in
which it starts.  Every line carries its byte position, which orders the lines of a file.
"""

from __future__ import annotations

import fnmatch
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from streamloom.session import ship_package

SCHEMA = "file string, file_name string, position long, body binary"
RANGE_BYTES = 64 << 20
READ_BYTES = 4 << 20
HEAD_BYTES = 256
LF, CR = 10, 13


def _ends(data: np.ndarray) -> np.ndarray:
    """Positions behind each terminator: LF, CRLF or a CR without LF; a CR at the very end counts."""
    after = np.append(data[1:], 0)
    return np.flatnonzero((data == LF) | ((data == CR) & (after != LF))) + 1


def _head(file) -> bytes | None:
    """The start of the first line, at most HEAD_BYTES; None while that line is still being written."""
    head = file.read_at(HEAD_BYTES, 0)
    ends = _ends(np.frombuffer(head, np.uint8))
    return head[: ends[0]].rstrip(b"\r\n") + b"\n" if len(ends) else head if len(head) == HEAD_BYTES else None


def last_line_end(file, size: int) -> int:
    """The position behind the last terminator within ``size`` bytes, found from the end."""
    stop = size
    while stop:
        start = max(0, stop - READ_BYTES)
        ends = _ends(np.frombuffer(file.read_at(stop - start, start), np.uint8))
        if len(ends):
            return start + int(ends[-1])
        stop = start
    return 0


@dataclass
class Range(InputPartition):
    """The lines of a file that start at ``start`` or later and before ``stop``; none goes beyond ``end``."""

    file: str
    name: str
    first: int
    start: int
    stop: int
    end: int


class LogFiles(DataSource):
    """Options: ``path`` of the folder, ``finished``, ``live`` (names that files have before rotation), ``fail_on_loss``."""

    @classmethod
    def name(cls) -> str:
        return "log_files"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LogReader:
        return LogReader(self.options)


class LogReader(DataSourceStreamReader):
    def __init__(self, options):
        self.uri = options["path"]
        self.finished = options.get("finished", "false") == "true"
        self.live = options.get("live", "*.log")
        self.fail_on_loss = options.get("fail_on_loss", "true") == "true"

    def _files(self, first: str = "") -> Iterator[tuple[str, str, pa.NativeFile, int]]:
        """Identity, name, open file and size of every file that has a first line, that named ``first`` before others.

        Files whose names start with '.' or '_' are still being delivered and left out.
        """
        store, folder = fs.FileSystem.from_uri(self.uri) if ":" in self.uri else (fs.LocalFileSystem(), self.uri)
        for info in sorted(store.get_file_info(fs.FileSelector(folder)), key=lambda info: info.base_name != first):
            if info.type != fs.FileType.File or info.base_name.startswith((".", "_")) or not info.size:
                continue
            with store.open_input_file(info.path) as file:
                head = _head(file)
                if head is None and self.finished:
                    head = file.read_at(HEAD_BYTES, 0)
                if head is not None:
                    yield f"{self._inode(store, info.path)}-{zlib.crc32(head):08x}", info.base_name, file, info.size

    @staticmethod
    def _inode(store: fs.FileSystem, path: str) -> int:
        """Zero where the storage has no inodes; files are then told apart by their first lines."""
        return os.stat(path).st_ino if isinstance(store, fs.LocalFileSystem) else 0

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        found = {}
        for identity, name, file, size in self._files():
            if identity in found:
                raise ValueError(f"{name} and {found[identity]['name']} can't be told apart")
            found[identity] = {"name": name, "position": size if self.finished else last_line_end(file, size)}
        return found

    def partitions(self, start: dict, end: dict) -> list[Range]:
        for identity, seen in start.items():
            # a file that was rotated had come to its end; one that vanished before that may have held unread lines
            if identity not in end and fnmatch.fnmatch(seen["name"], self.live) and self.fail_on_loss and not self.finished:
                raise FileNotFoundError(f"{seen['name']} is gone and was last read at byte {seen['position']}")
        ranges = []
        for identity, seen in end.items():
            first, last = start.get(identity, {"position": 0})["position"], seen["position"]
            if last < first:
                raise ValueError(f"{seen['name']} was cut from {first} to {last} bytes")
            ranges += [Range(identity, seen["name"], first, a, min(a + RANGE_BYTES, last), last) for a in range(first, last, RANGE_BYTES)]
        return ranges

    def read(self, part: Range) -> Iterator[pa.RecordBatch]:
        for identity, name, file, size in self._files(part.name):
            if identity == part.file:
                if size < part.end:
                    raise ValueError(f"{name} was cut to {size} bytes")
                yield from _lines(file, part)
                return
        raise FileNotFoundError(f"{part.name} is gone before its bytes {part.start} to {part.stop} were read")


def _lines(file, part: Range) -> Iterator[pa.RecordBatch]:
    """The lines of a range, in batches of about READ_BYTES."""
    at = part.start
    before = file.read_at(1, at - 1) if at else b"\n"
    inside = at > part.first and before not in (b"\n", b"\r")  # the line that goes on here started in an earlier range
    held = b""  # the start of a line whose end is still to come
    skip = before == b"\r"  # an LF here completes the terminator that came before
    while at < part.end:
        data = file.read_at(min(READ_BYTES, part.end - at), at)
        if data.endswith(b"\r") and at + len(data) < part.end:
            data += file.read_at(1, at + len(data))  # maybe the LF of a CRLF
        at += len(data)
        if skip and data.startswith(b"\n"):
            data = data[1:]
        skip = data.endswith(b"\r")
        base, data = at - len(held) - len(data), held + data
        octets = np.frombuffer(data, np.uint8)
        stops = _ends(octets)
        if at == part.end and len(data) > (stops[-1] if len(stops) else 0):
            stops = np.append(stops, len(data))  # the unterminated last line of a finished file
        starts = np.append(0, stops[:-1])[: len(stops)]
        held = data[stops[-1] :] if len(stops) else data
        if inside and len(stops):
            starts, stops, inside = starts[1:], stops[1:], False
        own = starts + base < part.stop
        if own.any():
            yield _batch(part, base, octets, starts[own], stops[own])
        if not own.all() or (len(stops) and base + stops[-1] >= part.stop) or (not len(stops) and not inside and base >= part.stop):
            return


def _batch(part: Range, base: int, octets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.RecordBatch:
    last = octets[stops - 1]
    bare = stops - ((last == LF) | (last == CR))
    bare -= (last == LF) & (bare > starts) & (octets[np.maximum(bare - 1, 0)] == CR)
    edges = np.zeros(len(octets) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, bare, -1)
    body = pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(np.append(0, np.cumsum(bare - starts)).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(octets[np.cumsum(edges[:-1]) > 0]))])
    same = [pa.array([value] * len(starts)) for value in (part.file, part.name)]
    return pa.record_batch([*same, pa.array(starts + base), body], ["file", "file_name", "position", "body"])


def log_lines(spark: SparkSession, folder: str, finished: bool = False, live: str = "*.log", fail_on_loss: bool = True) -> DataFrame:
    """A stream of the lines of all files in a folder that the executors can reach: file, file_name, position, body.

    A followed file that vanishes while it still has a name like ``live`` stops the query, since lines
    may be lost; ``fail_on_loss=False`` goes on without it.  Rotated files may be deleted once they were read.
    """
    ship_package(spark)
    spark.dataSource.register(LogFiles)
    options = {"path": folder, "finished": str(finished).lower(), "live": live, "fail_on_loss": str(fail_on_loss).lower()}
    return spark.readStream.format("log_files").options(**options).load()
