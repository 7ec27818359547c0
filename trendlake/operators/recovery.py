"""Deliveries that did not reach the tables: files without a usable notification, and rejected rows.

* :func:`missed_files`: raw files that no notification could hand over.
* :func:`rejected_rows`: delivered rows that cannot enter ``trending_videos``, with the reasons.
* :func:`store_rejected_rows`: keeps them, replacing what was kept of the same files before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import date_of_key, file_type_of_key, parse_integer, region_of_key
from trendlake.operators.files import notice_records, validate_csv_headers
from trendlake.operators.upsert import read_table_or_none
from trendlake.schemas import CSV_COLUMNS

#: Columns of the quarantine table: the raw row, then why it was rejected.
REJECTED_COLUMNS = ["file_key", *CSV_COLUMNS, "region", "ingestion_date", "reasons"]

#: With the partition column last, as the files hold them.
REJECTED_SCHEMA = ", ".join(f"{c} string" for c in ["file_key", *CSV_COLUMNS, "region"]) + ", reasons array<string>, ingestion_date string"


def missed_files(raw_files: DataFrame, file_notices: DataFrame) -> DataFrame:
    """Non-empty CSV and JSON objects that routing the notifications does not return.

    ``reason`` is ``no_notice`` when no record names the object, and
    ``no_size`` when all records that do lack its size.
    """
    named = notice_records(file_notices).groupBy(F.col("object_key").alias("file_key")).agg(
        F.bool_or(F.col("byte_size") != 0).alias("sized")
    )
    files = raw_files.select("file_key", "byte_size", "landed_at", file_type_of_key("file_key").alias("file_type"))
    files = files.where("byte_size > 0 and file_type is not null").join(named, "file_key", "left")
    return files.where("sized is null or not sized").select(
        "file_key",
        "file_type",
        region_of_key("file_key").alias("region"),
        date_of_key("file_key").alias("file_date"),
        "byte_size",
        "landed_at",
        F.when(F.col("sized").isNull(), "no_notice").otherwise("no_size").alias("reason"),
    )


def rejected_rows(trend_rows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Raw rows that have a reason to be rejected, unchanged and with repeats, and the sorted ``reasons``.

    A row of a file without a valid header is rejected whatever it holds; so is
    a row of a file that ``raw_files`` does not list.
    """
    views = parse_integer("views")
    accepted = validate_csv_headers(raw_files).where("valid").select("file_key", F.lit(True).alias("accepted"))
    reasons = F.array_compact(
        F.array(
            F.when(views.isNull() | (views < 0), "invalid_views"),
            F.when(F.col("video_id").isNull(), "missing_video_id"),
            F.when(F.col("accepted").isNull(), "rejected_file"),
        )
    )
    rows = trend_rows.join(accepted, "file_key", "left").withColumn("reasons", reasons)
    return rows.where(F.size("reasons") > 0).select(REJECTED_COLUMNS)


def store_rejected_rows(spark: SparkSession, delivered: DataFrame, raw_files: DataFrame, path: str) -> None:
    """Bring the quarantine table at ``path`` up to date with the files of the ``delivered`` rows.

    Rows have no key and repeats are kept, so the unit of replacement is the
    file: what the table holds of a delivered file goes, its rejected rows of
    now come, and rows of other files stay.  A rerun therefore changes nothing,
    and a repaired file leaves the table.  Only the landing days of the
    delivered files are read and written.
    """
    rows = rejected_rows(delivered, raw_files)
    stored = read_table_or_none(spark, path, REJECTED_SCHEMA)
    if stored is not None:
        files = delivered.select("ingestion_date", "file_key").distinct()
        days = files.select("ingestion_date").distinct()
        others = stored.join(days, "ingestion_date", "left_semi").join(files, ["ingestion_date", "file_key"], "left_anti")
        rows = rows.unionByName(others)
        # A day is replaced only if something is written for it; one without rejected rows left gets an empty row.
        emptied = stored.where("file_key is not null").select("ingestion_date").distinct().join(days, "ingestion_date", "left_semi")
        emptied = emptied.join(rows.select("ingestion_date").distinct(), "ingestion_date", "left_anti")
        rows = rows.unionByName(emptied, allowMissingColumns=True)
    (
        rows.hint("rebalance", "ingestion_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
        .parquet(path)
    )


def read_rejected_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows in quarantine."""
    return spark.read.schema(REJECTED_SCHEMA).parquet(path).where("file_key is not null").select(REJECTED_COLUMNS)
