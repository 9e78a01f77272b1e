"""Per-file operations on a landing folder that Spark's built-in file sources cannot perform.

Those sources skip empty and hidden files, silently replace invalid UTF-8 and cannot write a file under
a given name. The functions here run in ``mapInArrow`` tasks, with one input row per file. They stream
bytes and do not parse records. The module imports nothing from the package, because it is pickled by
value and sent to the executors.
"""

import bz2
import codecs
import gzip
import hashlib
import io
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 4096
_DECOMPRESSORS = {".gz": gzip.open, ".bz2": bz2.open}

_ALL_BUT_QUOTES_AND_LINE_FEEDS = bytes(
    byte for byte in range(256) if byte not in b'"\n'
)
_BLANK_LINE = re.compile(rb"\n[\x00-\x09\x0b-\x20]+\n")

# Paths that Spark's file sources hide, cannot open, or decompress contrary to the landing format.
_UNSUPPORTED_PATH_PATTERN = re.compile(
    r"(^|/)[._]|:|\._COPYING_$|\.(?!gz$|bz2$)(?i:gz|gzip|bz2|zstd?|lz4|snappy|deflate)$"
)


def per_row(
    task: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Call ``task`` with each input row's columns and group the tuples it yields into record batches."""
    results = (
        result
        for batch in batches
        for row in batch.to_pylist()
        for result in task(**row)
    )
    while chunk := list(islice(results, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def put_file(
    root: str, file_path: str, modified_at: datetime, content: bytes
) -> Iterator[tuple]:
    """Write one file atomically. The write is idempotent across task retries."""
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"{file_path!r} is not a plain relative path")
    file_system, base_path = _resolve_file_system(root)
    temp_path = f"{base_path}.incoming/{uuid.uuid4().hex}"
    target_path = f"{base_path}/{file_path}"
    for path in (temp_path, target_path):
        file_system.create_dir(posixpath.dirname(path))
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    if isinstance(file_system, fs.LocalFileSystem):
        mtime_ns = (modified_at - _EPOCH) // _MICROSECOND * 1000
        os.utime(temp_path, ns=(mtime_ns, mtime_ns))
    file_system.move(temp_path, target_path)
    yield (file_path,)


def list_entries(
    root: str,
    recursive: bool,
    file_path: str,
    size_bytes: int | None = None,
    modified_at: datetime | None = None,
) -> Iterator[tuple]:
    """Yield the path, size and modification time of each file whose relative path starts with ``file_path``.

    Unless ``recursive`` is set, a subfolder is yielded with a null size for a later pass to list. An input
    row that has a size is a file found by an earlier pass, and is yielded unchanged.
    """
    if size_bytes is not None:
        yield file_path, size_bytes, modified_at
        return
    file_system, base_path = _resolve_file_system(root)
    entries = file_system.get_file_info(
        fs.FileSelector(
            posixpath.dirname(f"{base_path}/{file_path}"), allow_not_found=True
        )
    )
    # Hadoop's local file system creates a checksum sidecar for each file it writes.
    crc_file_names = {f".{entry.base_name}.crc" for entry in entries}
    for entry in entries:
        path = entry.path[len(base_path) + 1 :]
        if not path.startswith(file_path) or entry.base_name in crc_file_names:
            continue
        if entry.is_file:
            yield _to_listing_row(path, entry)
        elif entry.type == fs.FileType.Directory:
            yield from (
                list_entries(root, True, f"{path}/")
                if recursive
                else [(f"{path}/", None, None)]
            )


def describe_file(root: str, file_path: str) -> Iterator[tuple]:
    """Yield the listing row for one file, if it still exists."""
    file_system, base_path = _resolve_file_system(root)
    if (entry := file_system.get_file_info(f"{base_path}/{file_path}")).is_file:
        yield _to_listing_row(file_path, entry)


def checksum_file(
    root: str, file_path: str, size_bytes: int, modified_at: datetime
) -> Iterator[tuple]:
    """Yield the listing row with the MD5 of the file's stored bytes."""
    with _ChecksumReader(root, file_path) as checksum_reader:
        yield file_path, size_bytes, checksum_reader.md5(), modified_at


def inspect_file(
    root: str, scratch: str, file_path: str, size_bytes: int, modified_at: datetime
) -> Iterator[tuple]:
    """Yield the listing row with the file's checksum, decoding error and the metadata Spark needs to read it.

    The metadata is the path to read, whether it is a copy, whether every line is a record, the byte count
    after the header, and the longest line length. In the rare case that Spark would skip a file because of
    its name or misread its header, or the file may have an unclosed quote, it is copied under ``scratch``.
    The copy has a plain header and ends with the checksum as a sentinel line, which is parsed as a separate
    record unless a quote is unclosed.
    """
    scan_result = _scan_file(root, file_path)
    source_path = f"{root}/{file_path}"
    may_be_misread = (
        _UNSUPPORTED_PATH_PATTERN.search(file_path)
        or not scan_result.has_plain_header
        or scan_result.unpaired_quotes % 2
    )
    is_copy = bool(may_be_misread and scan_result.body_bytes and not scan_result.error)
    if is_copy:
        (file_system, base_path), copy_name = (
            _resolve_file_system(scratch),
            f"{uuid.uuid4().hex}.csv",
        )
        file_system.create_dir(base_path)
        with file_system.open_output_stream(
            f"{base_path}/{copy_name}", compression=None
        ) as copy:
            copy.write(b"header\n")
            scan_result, source_path = (
                _scan_file(root, file_path, copy),
                f"{scratch}/{copy_name}",
            )
            copy.write(f"\n{scan_result.md5}\n".encode())
    is_line_per_record = not (scan_result.unpaired_quotes or scan_result.has_blank_line)
    read_metadata = (
        source_path,
        is_copy,
        is_line_per_record,
        scan_result.body_bytes,
        scan_result.longest_line,
    )
    yield file_path, size_bytes, scan_result.md5, modified_at, scan_result.error, *read_metadata


@dataclass
class _FileScanResult:
    """The checksum, decoding error and line statistics collected in a single pass over a file."""

    md5: str = ""
    error: str | None = None
    has_plain_header: bool = True
    has_blank_line: bool = False
    unpaired_quotes: int = 0
    body_bytes: int = 0
    longest_line: int = 0

    def add(self, lines: bytes) -> None:
        """Update the statistics with a block of complete lines."""
        padded_lines = b"\n" + lines + b"\n"
        line_lengths = np.diff(
            np.flatnonzero(np.frombuffer(padded_lines, np.uint8) == ord("\n"))
        )
        self.longest_line = max(self.longest_line, int(line_lengths.max()))
        self.has_blank_line |= bool(_BLANK_LINE.search(padded_lines))
        self.unpaired_quotes += _count_lines_with_odd_quotes(lines)
        self.body_bytes += len(lines)


class _ChecksumReader(io.RawIOBase):
    """A raw stream that computes a file's MD5 as it is read."""

    _stream = None

    def __init__(self, root: str, file_path: str):
        file_system, base_path = _resolve_file_system(root)
        self._stream = file_system.open_input_stream(
            f"{base_path}/{file_path}", compression=None
        )
        self._digest = hashlib.md5(usedforsecurity=False)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._stream.read(len(buffer))
        self._digest.update(data)
        buffer[: len(data)] = data
        return len(data)

    def md5(self) -> str:
        """Read any remaining bytes and return the checksum."""
        while self.read(_BUFFER_BYTES):
            pass
        return self._digest.hexdigest()

    def close(self) -> None:
        if self._stream:
            self._stream.close()


def _scan_file(
    root: str, file_path: str, copy: BinaryIO | None = None
) -> _FileScanResult:
    """Hash, decompress and decode a file in one pass, optionally copying the content after its header."""
    scan_result = _FileScanResult()
    decompress = _DECOMPRESSORS.get("." + file_path.rpartition(".")[2], nullcontext)
    checksum_reader = _ChecksumReader(root, file_path)
    with io.BufferedReader(checksum_reader, _BUFFER_BYTES) as buffered_reader:
        try:
            with decompress(buffered_reader) as content:
                header = content.readline().removeprefix(codecs.BOM_UTF8)
                scan_result.has_plain_header = max(
                    header.decode(), default=""
                ) > " " and not _count_lines_with_odd_quotes(header)
                while lines := content.read(_BUFFER_BYTES) + content.readline():
                    lines.decode()
                    scan_result.add(lines)
                    if copy:
                        copy.write(lines)
        except (UnicodeDecodeError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            scan_result.error = str(error)
        except OSError as error:
            # bz2 has no dedicated exception class. Any other OSError is a storage error and must fail the task.
            if error.args != ("Invalid data stream",):
                raise
            scan_result.error = str(error)
        scan_result.md5 = checksum_reader.md5()
    return scan_result


def _count_lines_with_odd_quotes(lines: bytes) -> int:
    return (
        lines.translate(None, _ALL_BUT_QUOTES_AND_LINE_FEEDS)
        .replace(b'""', b"")
        .count(b'"')
    )


def _to_listing_row(path: str, entry: fs.FileInfo) -> tuple:
    return path, entry.size, _EPOCH + entry.mtime_ns // 1000 * _MICROSECOND


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else root)
