"""Merge the small files that appends leave in the partitions of a table.

Only partitions with more files than their size needs are rewritten, through a
staged change (:mod:`trendlake.sources.changes`), so a stop loses and doubles no row.
One task reads the small files of each merged file and writes it; nothing is shuffled.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.upsert import partition_tag
from trendlake.schemas import TABLE_PARTITIONS
from trendlake.session import small_table
from trendlake.sources.changes import TableChange, finish_pending
from trendlake.sources.tables import read_table

#: Size a merged file should reach, in bytes.
TARGET_BYTES = 128 * 1024 * 1024


def partition_files(table: DataFrame, partitions: list[str]) -> DataFrame:
    """Rows, data files and bytes of each partition, from file footers alone."""
    files = table.groupBy(*partitions, "_metadata.file_path", "_metadata.file_size").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(*partitions).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    )


def compact_table(spark: SparkSession, root: str, name: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the files of table ``name`` up to ``target_bytes``; returns rows and files per partition, before and after.

    Merged rows can take less space than before and so need fewer files still;
    the merge is repeated until no partition has a file too many.
    """
    partitions, tag = TABLE_PARTITIONS[name], partition_tag(TABLE_PARTITIONS[name])
    finish_pending(spark, root)
    first = current = _listed(spark, root, name, partitions)
    while True:
        needed = {key: max(1, math.ceil(size / target_bytes)) for key, (_, _, files, size) in current.items()}
        crowded = [(key, needed[key]) for key, (_, _, files, _) in current.items() if files > needed[key]]
        if not crowded:
            break
        rows = read_table(spark, root, name)
        change = TableChange(spark, root, f"compaction {name} {uuid.uuid4().hex[:12]}")
        change.stage_merged([rows.where(tag == key).coalesce(files) for key, files in crowded], name, partitions)
        change.commit()
        current = _listed(spark, root, name, partitions)
    report = [(*values, current[key][1], first[key][2], current[key][2]) for key, (values, _, _, _) in first.items()]
    types = dict(read_table(spark, root, name).dtypes)
    return small_table(
        spark, report, ", ".join(f"{c} {types[c]}" for c in partitions) + ", row_count bigint, files_before bigint, files_after bigint"
    )


def _listed(spark: SparkSession, root: str, name: str, partitions: list[str]) -> dict[str, tuple]:
    """Per partition its values, rows, files and bytes; the list is as long as the table has partitions."""
    listed = partition_files(read_table(spark, root, name), partitions).withColumn("tag", partition_tag(partitions))
    return {row.tag: (tuple(row[c] for c in partitions), row.row_count, row.files, row.bytes) for row in listed.collect()}
