"""Readers of the raw feed tables, stored as Parquet in one folder.

``trend_rows`` holds the rows of delivered trending CSV files, every value as
text; ``raw_files`` lists the objects of the raw landing zone; ``category_docs``
holds category JSON documents; ``file_notices`` holds object-created
notifications.  Reads are lazy, so filters and column selections of the jobs
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("trend_rows", "raw_files", "category_docs", "file_notices")


def read_feed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored at ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trend_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "trend_rows")


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "raw_files")


def category_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "category_docs")


def file_notices(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_table(spark, folder, "file_notices")
