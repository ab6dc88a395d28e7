"""Tables and files that a job writes to the cluster's shared folder.

Every run writes to a new folder under ``spark.checkpoint.dir``. Tasks write
files under names of their own attempt, and only files listed in the saved
manifest are read, so a repeated or lost task leaves nothing that counts.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tabtext.session import work_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder in shared storage that no other run uses."""
    return work_dir(spark, f"llm/{name}-{uuid.uuid4().hex}")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def saved(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, which cuts its lineage."""
    path = f"{folder}/{name}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file(folder: str, name: str):
    """Open a new file for writing; returns the stream and the file's address."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def open_file(address: str):
    """Open a file for random reads."""
    system, path = fs.FileSystem.from_uri(address)
    return system.open_input_file(path)


def remove_folder(folder: str) -> None:
    """Delete a folder that the same run made with :func:`run_folder`."""
    system, path = fs.FileSystem.from_uri(folder)
    system.delete_dir(path)
