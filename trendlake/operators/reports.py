"""Reports over ``enriched_trending`` (and the clean facts).

Each report is one aggregation or filter over the whole table, expressed with
built-in functions so that Spark combines partial aggregates on the map side.
Per-group top-k reports filter a ``row_number`` directly, which Spark plans as
a window group limit: only k rows per group and partition reach the shuffle.
Exact distinct counts stay exact; approximate reports use HyperLogLog++ and
the Greenwald-Khanna quantile sketch, both mergeable partial aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import audit_stamp
from trendlake.schemas import TRENDING_SUMMARY_COLUMNS

#: Parameters of the daily top report: report day, rows per day, days back.
TOP_TRENDING_AS_OF = dt.date(2024, 2, 20)
TOP_TRENDING_K = 10
TOP_TRENDING_DAYS = 30

#: First trending year of the engagement report.
ENGAGEMENT_MIN_YEAR = 2024


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round half away from zero at ``scale`` decimals, keeping a double."""
    return F.round(c, scale).cast("double")


def percent_of(part: Column, whole: Column) -> Column:
    """``part / whole * 100``: division first, as a double."""
    return part.cast("double") / whole.cast("double") * 100


def top_trending_by_region(enriched: DataFrame, as_of: dt.date = TOP_TRENDING_AS_OF,
                           k: int = TOP_TRENDING_K, days: int = TOP_TRENDING_DAYS) -> DataFrame:
    """Each region's daily top ``k`` for trending days on or after ``as_of - days``.

    The day bound also bounds ``year`` and ``month``, so a partitioned table
    prunes whole partition folders.  NULL dates are dropped.  Sorted by
    region, day descending, rank.
    """
    since = as_of - dt.timedelta(days=days)
    year, month = F.col("year"), F.col("month")
    in_months = (year > since.year) | ((year == since.year) & (month >= since.month))
    rows = enriched.where(
        in_months & (F.col("trending_date") >= F.lit(since)) & (F.col("trending_rank") <= k)
    )
    return rows.select(
        "region", "trending_rank", "title", "channel_title", "category_title", "views", "likes",
        "comment_count", "engagement_rate", "like_ratio", "days_to_trend", "trending_date",
    ).orderBy("region", F.desc("trending_date"), "trending_rank")


def engagement_analysis(enriched: DataFrame, min_year: int = ENGAGEMENT_MIN_YEAR) -> DataFrame:
    """Rounded means per region and category title for trending years from ``min_year``."""
    scales = {"views": 0, "engagement_rate": 2, "like_ratio": 1, "days_to_trend": 1,
              "tag_count": 1, "title_length": 0}
    stats = enriched.where(F.col("year") >= min_year).groupBy("region", "category_title").agg(
        F.count(F.lit(1)).alias("video_count"),
        *[round_half_away(F.avg(c), s).alias(f"avg_{c}") for c, s in scales.items()],
    )
    return stats.orderBy(
        F.asc_nulls_last("region"),
        F.desc_nulls_last("avg_engagement_rate"),
        F.asc_nulls_last("category_title"),
    )


def monthly_category_stats(enriched: DataFrame) -> DataFrame:
    """Per year, month, region and title: rows, total views, mean engagement, exact channels."""
    return enriched.groupBy("year", "month", "region", "category_title").agg(
        F.count(F.lit(1)).alias("trending_video_count"),
        F.sum("views").alias("total_views"),
        F.avg("engagement_rate").alias("avg_engagement"),
        F.count_distinct("channel_title").alias("unique_channels"),
    )


def category_trends(enriched: DataFrame) -> DataFrame:
    """Monthly volume, views, engagement, channels and share of the month per region and title."""
    stats = monthly_category_stats(enriched)
    month = Window.partitionBy("year", "month", "region")
    share = percent_of(F.col("trending_video_count"), F.sum("trending_video_count").over(month))
    return stats.select(
        "year", "month", "region", "category_title", "trending_video_count", "total_views",
        round_half_away("avg_engagement", 2).alias("avg_engagement"),
        "unique_channels",
        round_half_away(share, 1).alias("category_share_pct"),
    ).orderBy(
        F.desc_nulls_last("year"),
        F.desc_nulls_last("month"),
        F.asc_nulls_last("region"),
        F.desc_nulls_last("trending_video_count"),
        F.asc_nulls_last("category_title"),
    )


def trending_summary(enriched: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Monthly per-region, per-title volume, views, means and exact distinct channels."""
    return (
        enriched.groupBy("region", "year", "month", "category_title")
        .agg(
            F.count(F.lit(1)).alias("video_count"),
            F.sum("views").alias("total_views"),
            F.avg("views").alias("avg_views"),
            F.avg("engagement_rate").alias("avg_engagement_rate"),
            F.avg("days_to_trend").alias("avg_days_to_trend"),
            F.count_distinct("channel_title").alias("unique_channels"),
        )
        .withColumn("computed_at", audit_stamp(now))
        .select(TRENDING_SUMMARY_COLUMNS)
    )


def daily_top_by_category(enriched: DataFrame, k: int = 3) -> DataFrame:
    """The top ``k`` videos by category rank per region, day and title."""
    return enriched.where(F.col("category_rank") <= k).select(
        "region", "trending_date", "category_title", "category_rank", "video_id", "title", "views",
        "engagement_rate",
    ).orderBy(
        F.asc_nulls_last("region"),
        F.desc_nulls_last("trending_date"),
        F.asc_nulls_last("category_title"),
        F.asc_nulls_last("category_rank"),
    )


def channel_leaderboard(enriched: DataFrame, k: int = 20) -> DataFrame:
    """Each region's ``k`` channels with the most trending video-days."""
    channels = (
        enriched.where(F.col("channel_title").isNotNull())
        .groupBy("region", "channel_title")
        .agg(
            F.count(F.lit(1)).alias("trending_rows"),
            F.count_distinct("video_id").alias("distinct_videos"),
            F.sum("views").alias("total_views"),
            F.min("trending_rank").alias("best_rank"),
        )
    )
    order = Window.partitionBy("region").orderBy(F.desc("trending_rows"), F.asc("channel_title"))
    ranked = channels.withColumn("channel_rank", F.row_number().over(order))
    return ranked.where(F.col("channel_rank") <= k).select(
        "region", "channel_rank", "channel_title", "trending_rows", "distinct_videos",
        "total_views", "best_rank",
    )


def share_within(df: DataFrame, count_col: str, group: list[str], name: str) -> DataFrame:
    """Add ``name``: ``count_col`` as a percentage of its total over ``group``, unrounded."""
    total = F.sum(count_col).over(Window.partitionBy(*group))
    return df.withColumn(name, percent_of(F.col(count_col), total))


def engagement_tier_mix(enriched: DataFrame) -> DataFrame:
    """Rows and share of each engagement tier per region and month."""
    counts = enriched.groupBy("region", "year", "month", "engagement_tier").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    return share_within(counts, "row_count", ["region", "year", "month"], "share_pct")


def content_type_mix(enriched: DataFrame) -> DataFrame:
    """Rows, mean views and engagement, and distinct videos per region and content type."""
    return enriched.groupBy("region", "content_type").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("views").alias("avg_views"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.count_distinct("video_id").alias("distinct_videos"),
    )


def publish_hour_profile(enriched: DataFrame) -> DataFrame:
    """Rows and mean engagement, days to trend and views per day by UTC weekday and hour."""
    return enriched.groupBy("region", "publish_day_of_week", "publish_hour").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
        F.avg("days_to_trend").alias("avg_days_to_trend"),
        F.avg("views_per_day").alias("avg_views_per_day"),
    )


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL with fewer than two such rows or a zero variance; clamped to [-1, 1]
    against rounding.  Built from the sample covariance and deviations, whose
    zero cases yield NULL instead of a division error.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    r = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def engagement_correlation(enriched: DataFrame) -> DataFrame:
    """Per region: correlation of engagement rate with tags, title length, hour and days to trend."""
    others = ["tag_count", "title_length", "publish_hour", "days_to_trend"]
    return enriched.groupBy("region").agg(
        *[pearson("engagement_rate", c).alias(f"corr_{c}") for c in others]
    )


def video_trend_runs(enriched: DataFrame) -> DataFrame:
    """Per video and region: first and last day, trending days, peak views, best rank."""
    return (
        enriched.where(F.col("trending_date").isNotNull())
        .groupBy("video_id", "region")
        .agg(
            F.min("trending_date").alias("first_day"),
            F.max("trending_date").alias("last_day"),
            F.count_distinct("trending_date").alias("trending_days"),
            F.max("views").alias("peak_views"),
            F.min("trending_rank").alias("best_rank"),
        )
    )


def multi_region_videos(clean: DataFrame) -> DataFrame:
    """Videos trending in two or more regions, with the sorted regions and their row count.

    Rows are first counted per (video, region), so the per-video step sees
    at most one row per region however many days a video trends.
    """
    per_region = clean.groupBy("video_id", "region").agg(F.count(F.lit(1)).alias("rows"))
    videos = per_region.groupBy("video_id").agg(
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        videos.withColumn("region_count", F.size("regions").cast("int"))
        .where(F.col("region_count") >= 2)
        .select("video_id", "regions", "region_count", "total_rows")
    )


def approx_unique_channels(enriched: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct channels per year, month, region and title (HyperLogLog++)."""
    return enriched.groupBy("year", "month", "region", "category_title").agg(
        F.count(F.lit(1)).alias("trending_video_count"),
        F.approx_count_distinct("channel_title", rsd).cast("double").alias("approx_channels"),
    )


def approx_views_quantiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of views per region and month.

    The sketch's rank error is at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (
        enriched.where(F.col("trending_date").isNotNull())
        .groupBy("region", "year", "month")
        .agg(F.count(F.lit(1)).alias("row_count"), q.alias("q"))
        .select(
            "region", "year", "month", "row_count",
            F.col("q")[0].cast("bigint").alias("median_views"),
            F.col("q")[1].cast("bigint").alias("p90_views"),
        )
    )


def category_affinity(described: DataFrame) -> DataFrame:
    """Per region and category: its share of the region's rows, against its share of all rows.

    An ``affinity`` above 1 means that the category is more popular in the
    region than overall.  ``category_position`` 1 is the region's dominant
    category.  Categories are told apart by id, because titles are localised.
    """
    known = described.where("category_id is not null").groupBy("region", "category_id").agg(
        F.max("category_title").alias("category_title"), F.count(F.lit(1)).alias("trending_rows")
    )
    # From here on there is one row per region and category.
    region, category, everything = Window.partitionBy("region"), Window.partitionBy("category_id"), Window.partitionBy()
    rows = F.col("trending_rows")
    shares = known.withColumns(
        {
            "region_share_pct": rows / F.sum(rows).over(region) * 100,
            "overall_share_pct": F.sum(rows).over(category) / F.sum(rows).over(everything) * 100,
        }
    )
    position = F.row_number().over(region.orderBy(F.desc("trending_rows"), "category_id"))
    return shares.select(
        "region", "category_id", "category_title", "trending_rows", "region_share_pct", "overall_share_pct",
        (F.col("region_share_pct") / F.col("overall_share_pct")).alias("affinity"), position.alias("category_position"),
    )
