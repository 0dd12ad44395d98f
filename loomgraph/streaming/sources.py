"""Stream source paths."""

from __future__ import annotations


def as_stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or for one Parquet file.

    The source treats a plain path as a folder; a single file is given as a glob that
    matches exactly that file.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return path[:-1] + "[" + path[-1] + "]"
    return path
