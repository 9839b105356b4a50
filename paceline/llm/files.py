"""Binary files on the storage that a cluster shares, written and read inside tasks."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


def _at(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if ":/" in uri else f"file://{uri}")


@contextmanager
def new_file(uri: str):
    """Write a file that appears under its name only when it is whole.

    A task that is tried again writes the same file once more, so a lost
    executor leaves at most an unfinished copy under another name.
    """
    store, path = _at(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part, compression=None) as out:
        yield out
    store.move(part, path)


def open_file(uri: str):
    """Open a stored file for reading at any place."""
    store, path = _at(uri)
    return store.open_input_file(path)
