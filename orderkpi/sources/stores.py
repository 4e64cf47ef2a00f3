"""Opening files from inside tasks, where Spark's own readers don't reach."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow import fs


def store_and_path(name: str) -> tuple[fs.FileSystem, str]:
    """The store of a file or folder as Spark names it, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(name, safe=":/@")))
