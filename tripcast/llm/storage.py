"""Binary files in shared storage, written and read by tasks."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager
from pathlib import Path

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from tripcast.session import new_work_dir


def share_package(spark: SparkSession) -> None:
    """Let Python workers that see this package's folder import it, wherever they start."""
    root = str(Path(__file__).resolve().parents[2])
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a URI, or of a plain local path."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


@contextmanager
def published(uri: str):
    """An output stream whose file appears under its name only once it is complete.

    A task that is run again writes the same name again, so a lost executor
    leaves neither a partial nor a second file under a final name.
    """
    store, path = locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, path)


def open_file(uri: str):
    """A seekable file that reads only the byte ranges asked for."""
    store, path = locate(uri)
    return store.open_input_file(path)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a frame under the shared checkpoint folder and return the written table.

    Later steps read the files, so a lost executor costs no earlier step.
    """
    path = new_work_dir(df.sparkSession, label) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread a short list of files so that each is read by a task of its own."""
    return files.repartition(max(1, files.count()))
