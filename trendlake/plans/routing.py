"""Hand raw files to the cleaning or the category job, each file once.

Files are named by object-created notifications
(:func:`trendlake.operators.files.route_file_events`), or found in the raw zone
although no notification handed them over.  CSV files go through header
alignment and cleaning into ``trending_videos`` (append once); JSON files join
the category document history, and both category tables are rebuilt.

A ledger table holds the keys handed over.  New files are taken in slices of
bounded size: a slice is processed, then entered in the ledger, then the next
one is looked up.  A run that stops between two slices has lost nothing and
repeats nothing; one that stops within a slice takes the slice again, and both
jobs skip what they have stored already.  Only the keys of one slice are ever
on the driver.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import date_of_key, region_of_key
from trendlake.operators import categories, files
from trendlake.operators.recovery import missed_files
from trendlake.operators.upsert import read_table_or_none
from trendlake.session import apply_recommended_conf, new_work_dir
from trendlake.sources import csv_files, json_files, tables
from trendlake.streaming.categories import add_documents, rebuild_categories
from trendlake.streaming.trending import append_files

log = logging.getLogger(__name__)

LEDGER = "routed_files"
LEDGER_SCHEMA = "object_key string, file_type string, run_id string, handed_at timestamp"

#: Files that are handed over at a time.
SLICE = 10_000


def dispatch_file_events(spark: SparkSession, file_notices: DataFrame, files_root: str, tables_root: str,
                         slice_files: int = SLICE) -> DataFrame:
    """Process the routed files not handed over before; returns the files handed over now."""
    apply_recommended_conf(spark)
    for row in files.skipped_file_events(file_notices).groupBy("reason").count().collect():
        log.info("skipped %d %s file records", row["count"], row["reason"])
    routed = files.route_file_events(file_notices).select("object_key", "file_type")
    return hand_over(spark, routed, files_root, tables_root, slice_files)


def recover_missed_files(spark: SparkSession, raw_files: DataFrame, file_notices: DataFrame, files_root: str, tables_root: str,
                         slice_files: int = SLICE) -> DataFrame:
    """Process the raw files that no notification could hand over, unless done before; returns those handed over now."""
    apply_recommended_conf(spark)
    missed = missed_files(raw_files, file_notices).select(F.col("file_key").alias("object_key"), "file_type")
    return hand_over(spark, missed, files_root, tables_root, slice_files)


def hand_over(spark: SparkSession, wanted: DataFrame, files_root: str, tables_root: str, slice_files: int = SLICE) -> DataFrame:
    """Process the ``wanted`` files (``object_key``, ``file_type``) that the ledger does not hold, slice by slice."""
    ledger_path, run_id = tables.table_path(tables_root, LEDGER), uuid.uuid4().hex
    listed = new_work_dir(spark, "wanted-files")
    wanted.write.parquet(listed)
    wanted = spark.read.parquet(listed)
    while True:
        ledger = read_table_or_none(spark, ledger_path, LEDGER_SCHEMA)
        pending = wanted if ledger is None else wanted.join(ledger, "object_key", "left_anti")
        taken = pending.orderBy("object_key").limit(slice_files).collect()
        if not taken:
            break
        process_files(spark, taken, files_root.rstrip("/"), tables_root)
        entries = spark.createDataFrame([(row.object_key, row.file_type, run_id) for row in taken], "object_key string, file_type string, run_id string")
        entries.withColumn("handed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(ledger_path)
        log.info("handed over %d files", len(taken))
    handed = spark.createDataFrame([], LEDGER_SCHEMA) if ledger is None else ledger.where(F.col("run_id") == run_id)
    return handed.select("object_key", "file_type")


def process_files(spark: SparkSession, taken: list[Row], root: str, tables_root: str) -> None:
    """Clean the CSV files and take in the category documents of one slice."""
    csv_paths = [f"{root}/{row.object_key}" for row in taken if row.file_type == "csv"]
    json_paths = [f"{root}/{row.object_key}" for row in taken if row.file_type == "json"]
    if csv_paths:
        append_files(spark, root, csv_paths, tables.table_path(tables_root, "trending_videos"))
    if json_paths:
        bodies = spark.read.text([csv_files.literal_path(path) for path in json_paths], wholetext=True)
        docs = json_files.documents_of(bodies, root)
        docs = docs.withColumns({"region": region_of_key("file_key"), "ingestion_date": date_of_key("file_key")})
        add_documents(spark, categories.normalize_category_docs(docs, keep=("file_key",)), tables_root)
        rebuild_categories(spark, tables_root)
