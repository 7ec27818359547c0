"""Rebuild of both category tables whenever new category documents land.

A file stream reads each new landed (normalised) document once.  Every
micro-batch first appends its documents to a document history table, skipping
files already there (a replayed batch adds nothing), and then rebuilds
``category_mapping`` and ``global_categories`` from the whole history.  The
checkpoint records which files were read, so a restart resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.operators import categories
from trendlake.operators.upsert import read_table_or_none
from trendlake.session import apply_recommended_conf
from trendlake.sources import json_files, tables

HISTORY = "category_documents"


def add_documents(spark: SparkSession, batch: DataFrame, tables_root: str) -> None:
    """Append the documents of files (``file_key``) that the history does not hold yet.

    Several documents of one region and day all count.
    """
    path = tables.table_path(tables_root, HISTORY)
    docs = batch.select("file_key", "region", "ingestion_date", "category_count", "categories")
    stored = read_table_or_none(spark, path)
    if stored is not None:
        docs = docs.join(stored.select("file_key"), "file_key", "left_anti")
    docs.write.mode("append").partitionBy("region").parquet(path)


def rebuild_categories(spark: SparkSession, tables_root: str) -> None:
    """Replace both category tables with their build over the whole document history."""
    history = tables.read_table(spark, tables_root, HISTORY)
    tables.replace_table(categories.build_category_mapping(history), tables_root, "category_mapping")
    mapping = tables.read_table(spark, tables_root, "category_mapping")
    tables.replace_table(categories.build_global_categories(mapping), tables_root, "global_categories")


def stream_categories(spark: SparkSession, source_root: str, tables_root: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream of landed documents below ``source_root``."""
    apply_recommended_conf(spark)
    docs = json_files.landed_documents_reader(spark, streaming=True).option(
        "recursiveFileLookup", True
    ).json(source_root)
    docs = docs.where(F.col("categories").isNotNull()).withColumn("file_key", F.col("_metadata.file_path"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        add_documents(session, batch, tables_root)
        rebuild_categories(session, tables_root)

    writer = docs.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute"
    )
    return writer.start()
