"""Executor-side I/O for headerless binary files on any Arrow-supported file system."""

import uuid

import pyarrow as pa
from pyarrow import fs


def create_file(folder: str, prefix: str) -> tuple[str, pa.NativeFile]:
    """Create a file in `folder` and return its name and output stream.

    The name is unique, so a retried or speculative task never overwrites another attempt's file. Readers locate
    files through the index, which records only the attempt that Spark commits.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    filename = f"{prefix}-{uuid.uuid4().hex}.bin"
    return filename, filesystem.open_output_stream(
        f"{path}/{filename}", compression=None
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file by URI or absolute path for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(location)
    return filesystem.open_input_file(path)
