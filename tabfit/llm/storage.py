"""Opening shared files from inside a task. Arrow covers mounted folders, HDFS and the common object stores."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem


def located(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path as Hadoop spells it, and the path within that system."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
