"""Binary files that Spark tasks write and read on shared storage.

Every task attempt writes a file of its own name and returns that name as a
row. Readers follow the rows of the attempts that succeeded, so a lost
executor or a repeated task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def located(uri: str) -> tuple[FileSystem, str]:
    """The store and the path in it; ``uri`` may be a plain path or a URI with one slash."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def create(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """A new file in ``folder``, and its URI."""
    uri = f"{folder}/{uuid.uuid4().hex}{ending}"
    store, path = located(uri)
    store.create_dir(path.rsplit("/", 1)[0])
    return uri, store.open_output_stream(path, compression=None)
