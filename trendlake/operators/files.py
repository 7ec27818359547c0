"""Checks and counts over raw files, their rows and object notifications.

* :func:`validate_csv_headers`: required columns of each CSV header.
* :func:`file_row_counts`: rows per CSV file, categories per JSON file.
* :func:`file_quality_report`: per-file validation, date and repeat counts.
* :func:`late_arrivals`: days between a trending day and its landing.
* :func:`route_file_events`: object notifications to the files to process.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions import (
    clean_text,
    date_of_key,
    file_type_of_key,
    parse_integer,
    parse_trending_date,
    region_of_key,
)
from trendlake.operators.categories import validate_category_docs
from trendlake.schemas import REQUIRED_CSV_COLUMNS

#: Schema of an object-created notification body.
NOTICE_SCHEMA = T.StructType(
    [
        T.StructField(
            "Records",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("eventName", T.StringType()),
                        T.StructField("eventTime", T.StringType()),
                        T.StructField(
                            "s3",
                            T.StructType(
                                [
                                    T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
                                    T.StructField(
                                        "object",
                                        T.StructType(
                                            [
                                                T.StructField("key", T.StringType()),
                                                T.StructField("size", T.LongType()),
                                            ]
                                        ),
                                    ),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        )
    ]
)


def missing_columns(header: Column, required: list[str] | None = None) -> Column:
    """Required column names absent from a header array, sorted ascending."""
    required = required or REQUIRED_CSV_COLUMNS
    return F.array_sort(F.array_except(F.array(*[F.lit(c) for c in required]), header))


def csv_objects(raw_files: DataFrame) -> DataFrame:
    """Non-empty objects routed as trending CSV files."""
    return raw_files.where((file_type_of_key("file_key") == "csv") & (F.col("byte_size") > 0))


def validate_csv_headers(raw_files: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per non-empty CSV object with a header: the missing required columns and validity.

    The header splits on commas; names compare exactly.
    """
    files = csv_objects(raw_files).where(F.col("header").isNotNull())
    missing = missing_columns(F.split("header", ",", -1), required)
    return files.select("file_key", (F.size(missing) == 0).alias("valid"), missing.alias("missing_columns"))


def file_row_counts(trend_rows: DataFrame, category_docs: DataFrame) -> DataFrame:
    """Rows per trending CSV file and items per valid category document."""
    csv = trend_rows.groupBy("file_key").agg(F.count(F.lit(1)).alias("row_count"))
    docs = validate_category_docs(category_docs).where("valid")
    return csv.select("file_key", F.lit("csv").alias("file_type"), "row_count").unionByName(
        docs.select("file_key", F.lit("json").alias("file_type"),
                    F.col("item_count").cast("bigint").alias("row_count"))
    )


def file_quality_report(trend_rows: DataFrame, raw_files: DataFrame) -> DataFrame:
    """Per trending CSV file: raw rows, invalid rows, bad dates, repeated keys, header validity.

    Rows are first aggregated per (file, key), so repeats are counted with
    NULL keys equal, and a large file is combined on the map side.
    """
    views = parse_integer("views")
    flagged = trend_rows.select(
        "file_key", "video_id", "trending_date", "region",
        (F.col("video_id").isNull() | views.isNull() | (views < 0)).cast("int").alias("invalid"),
        parse_trending_date("trending_date").isNull().cast("int").alias("bad_date"),
    )
    per_key = flagged.groupBy("file_key", "video_id", "trending_date", "region").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("invalid").alias("invalid"), F.sum("bad_date").alias("bad")
    )
    per_file = per_key.groupBy("file_key").agg(
        F.sum("rows").alias("raw_rows"),
        F.sum("invalid").cast("bigint").alias("invalid_rows"),
        F.sum("bad").cast("bigint").alias("bad_dates"),
        F.count(F.lit(1)).alias("distinct_keys"),
    )
    headers = validate_csv_headers(raw_files).select("file_key", F.col("valid").alias("header_ok"))
    return per_file.join(headers, "file_key", "left").select(
        "file_key", "raw_rows", "invalid_rows", "bad_dates",
        (F.col("raw_rows") - F.col("distinct_keys")).alias("repeated_rows"),
        "header_ok",
    )


def channel_name_variants(trend_rows: DataFrame) -> DataFrame:
    """Channels whose raw names differ only by surrounding spaces, per region.

    Cleaning trims the spaces, so these variants merge into one channel; the
    row count per channel shows how much that changes channel counts.
    """
    named = trend_rows.where(F.col("channel_title").isNotNull()).select(
        "region", F.col("channel_title").alias("raw_name"), clean_text("channel_title").alias("channel_title")
    )
    per_name = named.groupBy("region", "channel_title", "raw_name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_name.groupBy("region", "channel_title")
        .agg(
            F.array_sort(F.collect_list("raw_name")).alias("raw_names"),
            F.count(F.lit(1)).alias("variant_count"),
            F.sum("rows").alias("row_count"),
        )
        .where(F.col("variant_count") > 1)
    )


def late_arrivals(trend_rows: DataFrame) -> DataFrame:
    """Rows and distinct videos per region and landing lag in days; repeats are counted."""
    trending = parse_trending_date("trending_date")
    lagged = trend_rows.select(
        "region", "video_id",
        F.datediff(F.try_to_date("ingestion_date"), trending).alias("lag_days"),
        trending.alias("parsed"),
    ).where(F.col("parsed").isNotNull())
    return lagged.groupBy("region", "lag_days").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("video_id").alias("distinct_videos")
    )


def notice_records(file_notices: DataFrame) -> DataFrame:
    """One row per object record of all notices: decoded key, bucket and size.

    Notices are not told apart by their ids, which need not be unique.  Keys
    are URL-decoded with ``+`` as a space; a ``%`` that starts no escape stays
    as it is.  A missing size is 0.
    """
    records = file_notices.select(
        "received_at", F.explode(F.from_json("body", NOTICE_SCHEMA).getField("Records")).alias("r")
    )
    raw_key = F.col("r.s3.object.key")
    escaped = F.regexp_replace(raw_key, "%(?![0-9A-Fa-f]{2})", "%25")
    return records.select(
        "received_at",
        F.coalesce(F.try_url_decode(escaped), raw_key).alias("object_key"),
        F.col("r.s3.bucket.name").alias("bucket"),
        F.coalesce(F.col("r.s3.object.size"), F.lit(0)).alias("byte_size"),
    )


def route_file_events(file_notices: DataFrame) -> DataFrame:
    """Notifications to the distinct CSV and JSON objects to process.

    Records of size 0 and keys that are not ``csv/...csv`` or ``json/...json``
    (case-sensitive) are skipped.  Region and date come from the key's second
    and third segments, ``unknown`` when the key is too short.  When a key was
    notified more than once, its latest notification wins, then the larger
    size, then the later bucket.
    """
    routed = notice_records(file_notices).withColumn("file_type", file_type_of_key("object_key"))
    routed = routed.where((F.col("byte_size") != 0) & F.col("file_type").isNotNull())
    latest = F.max_by(F.struct("bucket", "byte_size", "file_type"), F.struct("received_at", "byte_size", "bucket"))
    return (
        routed.groupBy("object_key")
        .agg(latest.alias("n"))
        .select(
            "object_key",
            F.col("n.bucket").alias("bucket"),
            F.col("n.byte_size").alias("byte_size"),
            F.col("n.file_type").alias("file_type"),
            region_of_key("object_key").alias("region"),
            date_of_key("object_key").alias("file_date"),
        )
    )


def skipped_file_events(file_notices: DataFrame) -> DataFrame:
    """Records that routing skips, with the reason: ``empty`` or ``unsupported``."""
    records = notice_records(file_notices).withColumn("file_type", file_type_of_key("object_key"))
    reason = F.when(F.col("byte_size") == 0, "empty").when(F.col("file_type").isNull(), "unsupported")
    return records.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "object_key", "bucket", "byte_size", "reason"
    )
