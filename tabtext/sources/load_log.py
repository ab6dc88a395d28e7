"""Which loads into a table are complete, and what each of them took in.

A load writes its data to a folder that no other load uses, records what it
took in, and then commits by creating one empty file, which either exists or not.
Data of a load that stopped earlier is never read, and the next load takes in the
same input again. Loads into one table must not run at the same time.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.session import create_marker, file_names


def new_load_id() -> str:
    """An id that sorts after those of earlier loads."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class LoadLog:
    """The log kept in ``folder``; ``columns`` describe a record, as in a table schema."""

    spark: SparkSession
    folder: str
    columns: str

    def committed(self) -> list[str]:
        """Ids of all complete loads, oldest first."""
        return sorted(file_names(self.spark, f"{self.folder}/_commits"))

    def records(self) -> DataFrame:
        """What all complete loads took in, with their ``load_id``."""
        done = self.committed()
        schema = f"{self.columns}, load_id string"
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/_ledger").where(F.col("load_id").isin(done))

    def record(self, load_id: str, taken: DataFrame) -> DataFrame:
        """Write down what a load takes in and return it as written."""
        path = f"{self.folder}/_ledger/load_id={load_id}"
        taken.write.parquet(path)
        return self.spark.read.schema(self.columns).parquet(path)

    def commit(self, load_id: str) -> None:
        """Make the load count, in one step."""
        create_marker(self.spark, f"{self.folder}/_commits/{load_id}")
