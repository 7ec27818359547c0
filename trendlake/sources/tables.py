"""The five curated Parquet tables: layout, writers, readers, catalog and export.

Tables live in one folder, one sub-folder per table, partitioned as
:data:`trendlake.schemas.TABLE_PARTITIONS` says.  The daily batch replaces them
all; streams and file events append to ``trending_videos`` (see
:mod:`trendlake.operators.upsert`).  Writers rebalance rows by the partition columns first, so each
partition gets a few well-sized files instead of one file per task.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.schemas import TABLE_PARTITIONS, TABLE_SCHEMAS

log = logging.getLogger(__name__)

TABLES = tuple(TABLE_PARTITIONS)

#: Default catalog database of the curated tables.
DATABASE = "trendlake"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table read from its folder, partition values taken from the folder names.

    The five curated tables are read with their known schema, so no file
    footer is read to infer it and a table without rows reads as empty.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def replace_table(df: DataFrame, root: str, name: str, compression: str = "snappy", clustered: bool = False) -> None:
    """Replace table ``name`` with ``df``, in its partition layout, as compressed Parquet.

    With ``clustered`` the rows are written from where they are: for results
    whose region-days each lie in one task, such as daily ranks, which leave at
    most one file per region and day.
    """
    partitions = TABLE_PARTITIONS[name]
    out = df if clustered else df.hint("rebalance", *partitions)
    writer = out.write.mode("overwrite").option("compression", compression)
    if partitions:
        writer = writer.partitionBy(*partitions)
    writer.parquet(table_path(root, name))
    log.info("wrote %s", name)


def register_tables(spark: SparkSession, root: str, database: str = DATABASE) -> None:
    """Make the curated tables under ``root`` queryable as ``{database}.{name}``.

    A table is created once, as an external table over its folder, and keeps
    that folder; later calls add columns that compatible new files brought
    (merged schema), add new and drop vanished partitions, and refresh cached file lists.
    No table is ever dropped, so use one database per tables root.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in TABLES:
        qualified = f"{database}.{name}"
        path = table_path(root, name)
        on_disk = spark.read.option("mergeSchema", True).parquet(path).schema
        partitions = TABLE_PARTITIONS[name]
        if not spark.catalog.tableExists(qualified):
            # Columns and partition columns are inferred from the files.
            spark.sql(f"CREATE TABLE {qualified} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{path}'")
        else:
            known = {f.name for f in spark.table(qualified).schema.fields}
            added = [f for f in on_disk.fields if f.name not in known]
            if added:
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
                spark.sql(f"ALTER TABLE {qualified} ADD COLUMNS ({cols})")
        if partitions:
            spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
        spark.catalog.refreshTable(qualified)


def table_inventory(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Per registered table: its number of partitions (0 when unpartitioned) and rows."""
    frames = []
    for name in TABLES:
        qualified = f"{database}.{name}"
        partitions = spark.sql(f"SHOW PARTITIONS {qualified}").count() if TABLE_PARTITIONS[name] else 0
        frames.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(partitions).cast("bigint").alias("partition_count"),
                "row_count",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


#: CSV options under which white space, empty text and NULL (written as ``\\N``) survive saving and reading.
REPORT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
}


def export_report(df: DataFrame, path: str) -> None:
    """Save a report as CSV files with one header line each, into the folder ``path``."""
    df.write.mode("overwrite").options(**REPORT_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A report saved by :func:`export_report`, read back with its column names and types."""
    return (
        spark.read.schema(schema)
        .options(**REPORT_OPTIONS)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .csv(path)
    )
