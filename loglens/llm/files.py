"""Files that tasks write and read themselves, in the folder all executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path in it."""
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def write_file(folder: str, name: str, suffix: str, data: bytes) -> str:
    """Write a file under ``folder`` and return its path.

    The name gets a part of its own for every attempt, so a repeated or
    speculative task never touches another attempt's file. Readers open only
    the files that the finished job lists.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex[:8]}{suffix}"
    system, local = filesystem(path)
    system.create_dir(local.rpartition("/")[0], recursive=True)
    with system.open_output_stream(local, compression=None) as out:
        out.write(data)
    return path


def read_file(path: str) -> bytes:
    system, local = filesystem(path)
    with system.open_input_stream(local, compression=None) as file:
        return file.read()
