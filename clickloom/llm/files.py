"""Files on shared storage as tasks see them, through Arrow's file systems."""

import uuid

import pyarrow as pa
from pyarrow import fs


def unique_name(prefix: str, suffix: str) -> str:
    """A file name of one task attempt's own, so that a retry never meets a half-written file."""
    return f"{prefix}-{uuid.uuid4().hex}.{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    system, path = _resolve_path(folder)
    return system.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    system, path = _resolve_path(folder)
    return system.open_input_file(f"{path}/{name}")


def _resolve_path(folder: str) -> tuple[fs.FileSystem, str]:
    """Translate a qualified Hadoop path."""
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
