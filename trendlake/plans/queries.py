"""Jobs over a folder of feed tables: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds ``trend_rows``, ``raw_files``, ``category_docs`` and
``file_notices`` as Parquet.  Every job reads whole tables and composes the
operators of :mod:`trendlake.operators`; nothing is collected to the driver.
Jobs that build a curated table write it below the session's shared folder.
The distinct-value jobs (parse_flags, parse_tags, ...) show one operator's
output for every distinct input it meets, which makes each rule auditable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions import (
    clean_text,
    content_type,
    days_to_trend,
    engagement_rate,
    engagement_tier,
    like_ratio,
    parse_flag,
    parse_integer,
    parse_publish_time,
    parse_tags,
    parse_trending_date,
    publish_day_of_week,
    publish_hour,
    tag_count,
    text_length,
    views_per_day,
)
from trendlake.operators import activity, categories, clean, enrich, files, forecast, movements, ranking, recovery, reports, restatements
from trendlake.schemas import FLAG_COLUMNS
from trendlake.session import apply_recommended_conf, new_work_dir
from trendlake.sources import inputs, tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    apply_recommended_conf(spark)
    return inputs.trend_rows(spark, folder)


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ``trending_videos`` rows of all raw rows."""
    return clean.clean_trending(_raw(spark, folder))


def category_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The ``category_mapping`` rows of all category documents."""
    apply_recommended_conf(spark)
    docs = categories.normalize_category_docs(inputs.category_docs(spark, folder))
    return categories.build_category_mapping(docs)


def hot_days(spark: SparkSession, folder: str) -> list[tuple]:
    """Region-days too large for one task, counted on the raw rows (an upper bound of clean rows)."""
    raw = _raw(spark, folder)
    return ranking.find_hot_days(raw.select("region", parse_trending_date("trending_date").alias("trending_date")))


def enriched_rows(spark: SparkSession, folder: str, hot: list[tuple] | None = None) -> DataFrame:
    """The ``enriched_trending`` rows of all raw rows and documents; ``hot`` days are counted unless given."""
    hot = hot_days(spark, folder) if hot is None else hot
    return enrich.enrich_trending(clean_rows(spark, folder), category_mapping(spark, folder), hot_days=hot)


def described_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with category title, timing and classes, for reports that need no rank or channel count."""
    return enrich.describe(clean_rows(spark, folder), category_mapping(spark, folder))


def ranked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The described rows with their daily ranks, without channel counts."""
    return enrich.add_daily_ranks(described_rows(spark, folder), hot_days(spark, folder))


def _stored(spark: SparkSession, rows: DataFrame, name: str, clustered: bool = False) -> DataFrame:
    """``rows`` written as the curated table ``name`` in a fresh shared folder, read back."""
    root = new_work_dir(spark, name)
    tables.replace_table(rows, root, name, clustered=clustered)
    return tables.read_table(spark, root, name).select(rows.columns)


def _read_back(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh shared folder and read back, for jobs that use them several times."""
    path = new_work_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.parquet(path)


# Cleaning steps ------------------------------------------------------------


def cast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with its counters and category id parsed to integers (junk is NULL)."""
    return clean.cast_metrics(_raw(spark, folder)).select(
        "file_key", "video_id", "trending_date", "region", "ingestion_date",
        "views", "likes", "dislikes", "comment_count", "category_id",
    )


def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw flag text of the three flag columns with its boolean reading."""
    raw = _raw(spark, folder)
    values = raw.select(F.explode(F.array(*FLAG_COLUMNS)).alias("raw_value")).distinct()
    return values.select("raw_value", parse_flag("raw_value").alias("flag_value"))


def filter_valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows that have a video id and a non-negative parsed view count."""
    valid = clean.filter_valid_rows(clean.cast_metrics(_raw(spark, folder)))
    return valid.select("file_key", "video_id", "trending_date", "region", "ingestion_date", "views")


def dedupe_trending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One valid row per video, raw date text and region: the earliest landed copy."""
    raw = _raw(spark, folder).select(
        "file_key", "video_id", "trending_date", "region", "ingestion_date", "views"
    )
    valid = clean.filter_valid_rows(raw.withColumn("views", parse_integer("views")))
    return clean.dedupe_trending_rows(valid).select(
        "file_key", "video_id", "trending_date", "region", "ingestion_date", "views"
    )


def parse_trending_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw trending date text with its date, year and month."""
    values = _raw(spark, folder).select(F.col("trending_date").alias("raw_date")).distinct()
    parsed = values.withColumn("trending_date", parse_trending_date("raw_date"))
    return parsed.withColumns(
        {"year": F.year("trending_date"), "month": F.month("trending_date")}
    )


def parse_publish_time_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw publish time with its UTC instant (strict millisecond Z form)."""
    values = _raw(spark, folder).select(F.col("publish_time").alias("raw_time")).distinct()
    return values.withColumn("published_at", parse_publish_time("raw_time"))


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (field, raw text) of title, channel and description, trimmed and measured."""
    raw = _raw(spark, folder)
    pairs = raw.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("field"), F.col(c).alias("raw_value")) for c in
                  ("title", "channel_title", "description")]
            )
        ).alias("p")
    ).select("p.*").distinct()
    cleaned = F.when(F.col("field") == "description", clean_text("raw_value", null_as_empty=True)).otherwise(
        clean_text("raw_value")
    )
    return pairs.withColumn("clean_value", cleaned).withColumn("length", text_length("clean_value"))


def parse_tags_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw tag text with its tag array and count."""
    values = _raw(spark, folder).select(F.col("tags").alias("raw_tags")).distinct()
    return values.withColumn("tags_array", parse_tags("raw_tags")).withColumn(
        "tag_count", tag_count("tags_array")
    )


def engagement_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct counter combination of valid rows with its engagement rate and like ratio."""
    valid = clean.filter_valid_rows(clean.cast_metrics(_raw(spark, folder)))
    counters = valid.select("views", "likes", "dislikes", "comment_count").distinct()
    return counters.withColumns(
        {"engagement_rate": engagement_rate(), "like_ratio": like_ratio()}
    )


def clean_trending(spark: SparkSession, folder: str) -> DataFrame:
    """The typed, validated, deduplicated ``trending_videos`` rows, written as that table."""
    return _stored(spark, clean_rows(spark, folder), "trending_videos")


# Enrichment columns ----------------------------------------------------------


def days_to_trend_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (trending day, publish instant) of clean rows with the days between them."""
    pairs = clean_rows(spark, folder).select("trending_date", "published_at").distinct()
    return pairs.withColumn("days_to_trend", days_to_trend())


def publish_time_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct publish instant with its UTC hour and weekday."""
    times = clean_rows(spark, folder).select("published_at").distinct()
    return times.withColumns(
        {"publish_hour": publish_hour(), "publish_day_of_week": publish_day_of_week()}
    )


def views_per_day_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (views, days to trend) of clean rows with the views per day."""
    rows = clean_rows(spark, folder).select("views", days_to_trend().alias("days_to_trend"))
    return rows.distinct().withColumn("views_per_day", views_per_day())


def engagement_tier_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct engagement rate of clean rows with its tier."""
    rates = clean_rows(spark, folder).select("engagement_rate").distinct()
    return rates.withColumn("engagement_tier", engagement_tier())


def content_type_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct description length of clean rows with its content type."""
    lengths = clean_rows(spark, folder).select("description_length").distinct()
    return lengths.withColumn("content_type", content_type())


def join_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its regional category title (NULL when the region lacks the id)."""
    joined = enrich.join_categories(clean_rows(spark, folder), category_mapping(spark, folder))
    return joined.select("video_id", "trending_date", "region", "category_id", "views", "category_title")


def trending_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its position by views within its region and day."""
    return ranked_rows(spark, folder).select("region", "trending_date", "trending_rank", "video_id", "views")


def category_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its position by views within its region, day and category title."""
    return ranked_rows(spark, folder).select(
        "region", "trending_date", "category_title", "category_rank", "video_id", "views"
    )


def channel_trending_count(spark: SparkSession, folder: str) -> DataFrame:
    """Trending video-days per region and channel over all history."""
    return enrich.channel_trending_counts(clean_rows(spark, folder))


def views_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (region, day, views) with the percent rank of the views that day."""
    return ranked_rows(spark, folder).select("region", "trending_date", "views", "views_percentile").distinct()


def enrich_trending(spark: SparkSession, folder: str) -> DataFrame:
    """The 36-column ``enriched_trending`` rows, written as that table."""
    hot = hot_days(spark, folder)
    return _stored(spark, enriched_rows(spark, folder, hot), "enriched_trending", clustered=not hot)


# Categories ------------------------------------------------------------------


def validate_category_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Per category document: whether it is usable, and its item count."""
    apply_recommended_conf(spark)
    return categories.validate_category_docs(inputs.category_docs(spark, folder))


def build_category_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """The ``category_mapping`` rows: latest definition per region and category id, written as that table."""
    return _stored(spark, category_mapping(spark, folder), "category_mapping")


def build_global_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ``global_categories`` rows: one per category id and title, with its regions."""
    return _stored(spark, categories.build_global_categories(category_mapping(spark, folder)), "global_categories")


# Reports ---------------------------------------------------------------------


def trending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The ``trending_summary`` rows: monthly volume, views, means and channels per category."""
    return _stored(spark, reports.trending_summary(described_rows(spark, folder)), "trending_summary")


def top_trending_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's daily top ten over the last 30 days before the report day."""
    return reports.top_trending_by_region(ranked_rows(spark, folder))


def engagement_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded engagement means per region and category for trending days from 2024."""
    return reports.engagement_analysis(described_rows(spark, folder))


def category_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly volume, views, engagement, channels and share of the month per category."""
    return reports.category_trends(described_rows(spark, folder))


def daily_top_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """The top three videos per region, day and category."""
    return reports.daily_top_by_category(ranked_rows(spark, folder))


def channel_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's twenty channels with the most trending video-days."""
    return reports.channel_leaderboard(ranked_rows(spark, folder))


def engagement_tier_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows and share of each engagement tier per region."""
    return reports.engagement_tier_mix(described_rows(spark, folder))


def content_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean views and engagement, and distinct videos per region and content type."""
    return reports.content_type_mix(described_rows(spark, folder))


def publish_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, engagement, days to trend and views per day by UTC publish weekday and hour."""
    return reports.publish_hour_profile(described_rows(spark, folder))


def engagement_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, the correlation of engagement rate with tags, title length, hour and days to trend."""
    return reports.engagement_correlation(described_rows(spark, folder))


def video_trend_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and region: first and last day, trending days, peak views, best rank."""
    return reports.video_trend_runs(ranked_rows(spark, folder))


def multi_region_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos trending in two or more regions, with those regions and their rows."""
    return reports.multi_region_videos(clean_rows(spark, folder))


def approx_unique_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct channels per month, region and category (HyperLogLog++)."""
    return reports.approx_unique_channels(described_rows(spark, folder))


def approx_views_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of views per region and month."""
    return reports.approx_views_quantiles(described_rows(spark, folder))


# Changes over time ---------------------------------------------------------------


def channel_daily_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day change in views and rank per video and region, to find fast risers."""
    return movements.channel_daily_momentum(ranked_rows(spark, folder))


def region_spread(spark: SparkSession, folder: str) -> DataFrame:
    """How many videos each pair of regions shares, and which region has them first."""
    return movements.region_spread(clean_rows(spark, folder))


def tag_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly use of each tag per region, with its engagement and the month before."""
    return movements.tag_trends(clean_rows(spark, folder))


def tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that occur together in the same videos more often than chance, to suggest further tags."""
    return movements.tag_pairs(_read_back(spark, clean_rows(spark, folder).select("video_id", "tags_array").distinct(), "video-tags"))


def trending_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every correction of a snapshot's view count, written as a table, to restate reports as of any landing day."""
    path = new_work_dir(spark, "trending_revisions")
    valid = clean.filter_valid_rows(clean.cast_metrics(_raw(spark, folder)))
    movements.trending_revisions(valid).write.parquet(path)
    return spark.read.parquet(path)


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How far each month's rows and views have moved since the month ended."""
    valid = clean.filter_valid_rows(clean.cast_metrics(_raw(spark, folder)))
    return restatements.monthly_restatements(movements.trending_revisions(valid))


def trend_survival(spark: SparkSession, folder: str) -> DataFrame:
    """The share of videos that stay on trending for longer than any number of days, per region."""
    return restatements.trend_survival(clean_rows(spark, folder))


def feed_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which a region delivered no usable trending file."""
    apply_recommended_conf(spark)
    return movements.feed_gaps(inputs.raw_files(spark, folder))


def active_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct channels of the last 1, 7 and 30 days per region and day, from a stored table of each day's channels."""
    path = new_work_dir(spark, "channel_days")
    activity.channel_days(clean_rows(spark, folder)).write.parquet(path)
    return activity.active_channels(spark.read.parquet(path))


def forecast_next_day_views(spark: SparkSession, folder: str, split: dt.date = dt.date(2024, 2, 1)) -> DataFrame:
    """Forecast views of the next day for every video and day from ``split`` on, learned from the days before."""
    return forecast.forecast_next_day_views(_read_back(spark, forecast.daily_views(clean_rows(spark, folder)), "daily-views"), split)


def category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories dominate in each region, and where one is more popular than overall."""
    titled = enrich.join_categories(clean_rows(spark, folder), category_mapping(spark, folder))
    return reports.category_affinity(titled)


# Files and monitoring ----------------------------------------------------------


def validate_csv_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-empty trending CSV object: the required columns its header lacks."""
    apply_recommended_conf(spark)
    return files.validate_csv_headers(inputs.raw_files(spark, folder))


def file_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per trending CSV file and items per usable category document."""
    return files.file_row_counts(_raw(spark, folder), inputs.category_docs(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row that cannot enter the fact table, with the reasons, kept in a table of its own."""
    path = new_work_dir(spark, "rejected_rows")
    recovery.store_rejected_rows(spark, _raw(spark, folder), inputs.raw_files(spark, folder), path)
    return recovery.read_rejected_rows(spark, path)


def missed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV and JSON files that no notification could hand over, with the reason."""
    apply_recommended_conf(spark)
    return recovery.missed_files(inputs.raw_files(spark, folder), inputs.file_notices(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per trending CSV file: raw, invalid, bad-date and repeated rows, and header validity."""
    return files.file_quality_report(_raw(spark, folder), inputs.raw_files(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and videos per region and landing lag in days, to size backfills."""
    return files.late_arrivals(_raw(spark, folder))


def route_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct CSV and JSON objects to process, from object-created notifications."""
    apply_recommended_conf(spark)
    return files.route_file_events(inputs.file_notices(spark, folder))


def skipped_file_events(spark: SparkSession, folder: str) -> DataFrame:
    """The notification records routing skips, with the reason."""
    apply_recommended_conf(spark)
    return files.skipped_file_events(inputs.file_notices(spark, folder))


def channel_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose raw names differ only by surrounding spaces, per region."""
    return files.channel_name_variants(_raw(spark, folder))


def category_title_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each title change of a category between consecutive documents of its region."""
    apply_recommended_conf(spark)
    docs = categories.normalize_category_docs(inputs.category_docs(spark, folder))
    return categories.category_title_changes(docs)
