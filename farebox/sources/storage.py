"""Open files from inside Spark tasks through Arrow's file-system layer.

Used where Spark's own file sources cannot help (reading only a file's first
line, listing names Spark treats as hidden). Local paths, ``file:`` URIs and the
object stores and HDFS that Arrow supports all work the same way.
"""

from __future__ import annotations

import csv
import io


def filesystem(path: str):
    """(file system, path within it) for a local path or a URI."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def parts(path: str):
    """(file system, paths within it) of a file, or of the parts of one delivered as a folder, in order."""
    from pyarrow import fs

    fs_, inner = filesystem(path)
    if fs_.get_file_info(inner).type != fs.FileType.Directory:
        return fs_, [inner]
    found = [i.path for i in fs_.get_file_info(fs.FileSelector(inner)) if i.type == fs.FileType.File and i.base_name[0] not in "._"]
    if not found:
        raise FileNotFoundError(f"no parts in {path}")
    return fs_, sorted(found)


def first_line(path: str, chunk: int = 65_536) -> str:
    """The first line of a file (decompressed by its extension), without the line break."""
    fs_, (inner, *_) = parts(path)
    data = b""
    with fs_.open_input_stream(inner, compression="detect") as fh:
        while b"\n" not in data:
            block = fh.read(chunk)
            if not block:
                break
            data += block
    line = data.split(b"\n", 1)[0].rstrip(b"\r")
    return line.decode("utf-8-sig")


def first_records(path: str, n: int) -> list[list[str]]:
    """The first ``n`` + 1 CSV records of a file (header first), reading no further."""
    fs_, files = parts(path)
    out: list[list[str]] = []
    for inner in files:
        with fs_.open_input_stream(inner, compression="detect") as raw:
            text = io.TextIOWrapper(io.BufferedReader(_Readable(raw)), encoding="utf-8-sig", newline="")
            records = csv.reader(text)
            if out:  # every part repeats the header
                next(records, None)
            for record in records:
                out.append(record)
                if len(out) > n:
                    return out
    return out


class _Readable(io.RawIOBase):
    """Adapts an Arrow input stream to Python's buffered reader."""

    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._stream.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)
