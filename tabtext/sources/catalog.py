"""Typed catalog tables that landed files are appended to, each file once.

Tables are Parquet and have one partition per load. Rows carry the landed file and
line they come from and ``load_folder``, the folder that was loaded. A load writes
only the rows of files that no complete load has taken in; stored files are never
rewritten. Only complete loads are partitions of the table, so a load that stops at
any point leaves nothing that counts, and running it again loses and repeats nothing.

Tables are declared at an explicit location under the warehouse folder, so a new
session attaches the stored loads again.

A keyed table holds the current row of every key of one landing folder. Merging new
loads writes a new version of it next to the old one and then switches over.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabtext.sources.load_log import LoadLog, new_load_id
from tabtext.sources.movies import MovieTable, accepted_files, table_rows

_SQL_TYPES = {"string": "STRING", "int": "INT", "float": "FLOAT", "bigint": "BIGINT"}


def use_database(spark: SparkSession, database: str) -> None:
    """Create ``database`` if absent and make it current."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)


def table_location(spark: SparkSession, database: str, name: str) -> str:
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{database}.db/{name}"


def declare_table(spark: SparkSession, database: str, name: str, columns: dict[str, str]) -> str:
    """Declare a Parquet table with a partition per load if it does not exist; returns its quoted name."""
    full = f"`{database}`.`{name}`"
    if not spark.catalog.tableExists(f"{database}.{name}"):
        cols = ", ".join(f"`{c}` {t}" for c, t in columns.items())
        location = table_location(spark, database, name)
        spark.sql(f"CREATE TABLE {full} ({cols}, load_id STRING) USING parquet PARTITIONED BY (load_id) LOCATION '{location}'")
    return full


def attach_loads(spark: SparkSession, full: str, log: LoadLog) -> None:
    """Make every complete load a partition of the table."""
    known = {r.partition.removeprefix("load_id=") for r in spark.sql(f"SHOW PARTITIONS {full}").collect()}
    for load_id in log.committed():
        if load_id not in known:
            spark.sql(f"ALTER TABLE {full} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}')")


def load_files(spark: SparkSession, lines: DataFrame, table: MovieTable, folder: str, database: str = "movies") -> DataFrame:
    """Append the accepted landed files of ``folder``, whose lines are given, that
    the catalog table doesn't hold yet; returns its rows of that folder.

    A landed file is known by folder and name: what has been loaded stays as it
    is, also if the file is landed again with other lines."""
    folder = folder.rstrip("/")
    use_database(spark, database)
    columns = {c: _SQL_TYPES[t] for c, t in table.columns}
    full = declare_table(spark, database, table.name, columns | {"load_file": "STRING", "load_line": "BIGINT", "load_folder": "STRING"})
    log = LoadLog(spark, table_location(spark, database, table.name), "load_folder string, load_file string")
    loaded = log.records().where(F.col("load_folder") == folder).select(F.col("load_file").alias("file_name"))
    new = accepted_files(lines, table).distinct().join(loaded, "file_name", "left_anti")
    if not new.isEmpty():
        load_id = new_load_id()
        taken = log.record(load_id, new.select(F.lit(folder).alias("load_folder"), F.col("file_name").alias("load_file")))
        rows = table_rows(lines, table, files=taken.select(F.col("load_file").alias("file_name")))
        rows.withColumn("load_folder", F.lit(folder)).write.parquet(f"{log.folder}/load_id={load_id}")
        log.commit(load_id)
    attach_loads(spark, full, log)
    return spark.table(full).where(F.col("load_folder") == folder)


def merge_loads(spark: SparkSession, table: MovieTable, folder: str, database: str = "movies") -> DataFrame:
    """Merge what has been loaded from ``folder`` into a table keyed by the first
    column of ``table``; returns the keyed table.

    Rows apply in order of landed file and line; a later one replaces all values of
    an earlier one, nulls included. Loads that were merged before are not read again,
    and without new ones nothing is written. ``source_file`` and ``source_line`` tell
    where a row comes from."""
    folder = folder.rstrip("/")
    name = f"{table.name}_current_{zlib.crc32(folder.encode()):08x}"
    log = LoadLog(spark, table_location(spark, database, name), "merged_load string")
    loads = LoadLog(spark, table_location(spark, database, table.name), "load_folder string, load_file string")
    arrived = loads.records().where(F.col("load_folder") == folder).select(F.col("load_id").alias("merged_load")).distinct()
    new = [r.merged_load for r in arrived.join(log.records(), "merged_load", "left_anti").collect()]
    versions = log.committed()
    (key, _), *others = table.columns
    columns = ", ".join(f"`{c}` {_SQL_TYPES[t]}" for c, t in table.columns) + ", source_file STRING, source_line BIGINT"
    if new or not versions:
        rows = spark.table(f"`{database}`.`{table.name}`").where(F.col("load_id").isin(new) & (F.col("load_folder") == folder))
        rows = rows.select(*[c for c, _ in table.columns], F.col("load_file").alias("source_file"), F.col("load_line").alias("source_line"))
        if versions:
            rows = rows.unionByName(spark.read.schema(columns).parquet(f"{log.folder}/version={versions[-1]}"))
        values = F.struct(*[c for c, _ in others], "source_file", "source_line")
        last = rows.groupBy(key).agg(F.max_by(values, F.struct("source_file", "source_line")).alias("last")).select(key, "last.*")
        versions.append(new_load_id())
        last.write.parquet(f"{log.folder}/version={versions[-1]}")
        log.record(versions[-1], spark.createDataFrame([(x,) for x in new], "merged_load string"))
        log.commit(versions[-1])
    full, location = f"`{database}`.`{name}`", f"{log.folder}/version={versions[-1]}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {full} SET LOCATION '{location}'")
    return spark.table(full)
