"""Executor-side writer that produces one named file per row.

Spark's built-in writers generate their own file names and commit each directory in turn from one
process. Feed files need exact names and number in the millions, so tasks write them directly.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from wardpulse.sources import folders
from wardpulse.sources.scratch import materialise


def write_text_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's ``text`` to ``file_name`` in a new directory and return the other columns.

    Each file is written atomically. Existing files are assumed identical and skipped, so writes are
    idempotent under task retries and duplicate rows. Where the file system allows it,
    ``modified_ms`` sets the modification time, which file streams use to order their input.
    """
    spark = files_df.sparkSession
    folders.create(spark, output_dir)
    uri = _to_arrow_uri(folders.qualify_path(spark, output_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, text, mtime in zip(
                batch["file_name"], batch["text"], batch["modified_ms"]
            ):
                _write_file_atomically(
                    filesystem, f"{root}/{name}", text.as_buffer(), mtime.as_py()
                )
            yield batch.drop_columns(["text", "modified_ms"])

    return materialise(
        files_df.mapInArrow(
            write_partition, files_df.drop("text", "modified_ms").schema
        )
    )


def _to_arrow_uri(hadoop_path: str) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", hadoop_path), safe="/:@")


def _write_file_atomically(
    filesystem: fs.FileSystem, path: str, content: pa.Buffer, modified_ms: int
) -> None:
    if filesystem.get_file_info(path).is_file:
        return
    parent = path.rpartition("/")[0]
    filesystem.create_dir(parent)
    temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    if isinstance(filesystem, fs.LocalFileSystem):
        os.utime(temp_path, ns=(modified_ms * 1_000_000,) * 2)
    try:
        filesystem.move(temp_path, path)
    except OSError:
        if not filesystem.get_file_info(path).is_file:
            raise
        filesystem.delete_file(temp_path)
