"""Opening files in the storage that Spark's driver and executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def shared(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path inside it, for local, HDFS and object-store folders."""
    if re.match(r"file:/(?!//)", uri):  # Hadoop writes file:/x and file://x alike
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)
