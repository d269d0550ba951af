"""Binary files that tasks write to and read from the shared storage folder."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or URI (file, hdfs, s3, gs ...)."""
    folder = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", folder))
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str):
    """A new file of its own for each attempt at a task: path and open stream. Only paths that
    a finished task returns count, so what a lost task leaves behind is never read."""
    system, path = shared_files(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(path: str):
    system, at = shared_files(path)
    return system.open_input_file(at)
