"""Files that tasks write to and read from the cluster's shared folder.

Each task writes files under names of its own and returns rows that name
them. Those rows, stored as a table, are the list of valid files: what a lost
or repeated task left behind is in no list and is never read.
"""

from __future__ import annotations

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """A new file below the URI ``folder``: its URI and a stream to write it."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    return uri, system.open_output_stream(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """The list ``files`` dealt over as many tasks as it has rows, however little that is to move."""
    return files.repartition(max(1, files.count()))


def open_file(uri: str):
    """A file opened for reads of any byte range."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)
