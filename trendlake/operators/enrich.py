"""Enrichment of clean facts into the 36-column ``enriched_trending`` table.

Adds the regional category title, timing columns, daily ranks, the channel's
trending frequency, the views percentile and two classifications.  Ranks,
counts and percentiles span the whole clean table, never one batch.

Plan shape: the category dimension is broadcast (measured first); channel
frequencies are a partial aggregation, stored and broadcast back (a hot
channel never lands in one window task); the trending rank and the views percentile share one
shuffle by region and day, and the category rank reuses it, because hash
partitioning on (region, day) already clusters (region, day, title).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import (
    audit_stamp,
    content_type,
    days_to_trend,
    engagement_tier,
    publish_day_of_week,
    publish_hour,
    views_per_day,
)
from trendlake.operators import ranking
from trendlake.operators.joins import lookup_join
from trendlake.schemas import ENRICHED_TRENDING_COLUMNS
from trendlake.session import new_work_dir

#: Most channels whose counts are broadcast, at some 60 bytes each.
MAX_CHANNELS = 4_000_000

DAY = ["region", "trending_date"]
DAY_CATEGORY = ["region", "trending_date", "category_title"]
CHANNEL = ["region", "channel_title"]


def by_views_desc(*partition: str) -> Window:
    """Rows of a group by views descending, then video id ascending."""
    return Window.partitionBy(*partition).orderBy(F.desc("views"), F.asc("video_id"))


def join_categories(clean: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left-join the regional ``category_title``; no row is added or lost.

    The mapping has one row per (region, category_id), so the join cannot
    multiply rows; a NULL or unknown id gives a NULL title.
    """
    titles = mapping.select("region", "category_id", "category_title")
    return lookup_join(clean, titles, ["region", "category_id"], "left")


def add_timing(df: DataFrame) -> DataFrame:
    """Days to trend, UTC publish hour and weekday, and views per day."""
    df = df.withColumns(
        {
            "days_to_trend": days_to_trend(),
            "publish_hour": publish_hour(),
            "publish_day_of_week": publish_day_of_week(),
        }
    )
    return df.withColumn("views_per_day", views_per_day())


def channel_trending_counts(clean: DataFrame) -> DataFrame:
    """Rows per (region, channel) over all history; a NULL channel is one group."""
    return clean.groupBy(*CHANNEL).agg(F.count(F.lit(1)).alias("channel_trending_count"))


def add_channel_trending_count(df: DataFrame, max_channels: int = MAX_CHANNELS) -> DataFrame:
    """Give every row its (region, channel) row count over the whole table.

    The counts are stored and broadcast under a hash of the channel, so the
    rows stay where they are.  Only if two channels share a hash, or there are
    more than ``max_channels``, are rows and counts joined by name.
    """
    path = new_work_dir(df.sparkSession, "channel-counts")
    counts = channel_trending_counts(df)
    counts.withColumn("channel_hash", F.xxhash64(*CHANNEL)).write.parquet(path)
    counts = df.sparkSession.read.schema("region string, channel_title string, channel_trending_count long, channel_hash long").parquet(path)
    channels, hashes = counts.agg(F.count(F.lit(1)), F.count_distinct("channel_hash")).first()
    if channels > max_channels or hashes < channels:
        return lookup_join(df, counts.drop("channel_hash"), CHANNEL, "left", null_safe=True, measure=False)
    hashed = F.broadcast(counts.select("channel_hash", "channel_trending_count"))
    return df.withColumn("channel_hash", F.xxhash64(*CHANNEL)).join(hashed, "channel_hash", "left").drop("channel_hash")


def add_daily_ranks(df: DataFrame, hot_days: list[tuple] | None = None) -> DataFrame:
    """Trending rank and views percentile per region and day, then the category rank.

    NULL dates form one group, and so do NULL titles.  Days listed in
    ``hot_days`` are ranked in view-range buckets (see :mod:`ranking`).
    """
    return ranking.daily_ranks(df, by_views_desc, hot_days)


def describe(clean: DataFrame, mapping: DataFrame) -> DataFrame:
    """Clean facts with their category title, timing, tier and content type: all that needs no other row."""
    return add_timing(join_categories(clean, mapping)).withColumns(
        {"engagement_tier": engagement_tier(), "content_type": content_type()}
    )


def enrich_trending(clean: DataFrame, mapping: DataFrame, now: dt.datetime | None = None,
                    hot_days: list[tuple] | None = None) -> DataFrame:
    """Clean facts and the category mapping to ``enriched_trending``.

    ``hot_days`` are the region-days too large for one task
    (:func:`trendlake.operators.ranking.find_hot_days`); none by default.
    """
    df = add_channel_trending_count(describe(clean, mapping))
    df = add_daily_ranks(df, hot_days).withColumn("enriched_at", audit_stamp(now))
    return df.select(ENRICHED_TRENDING_COLUMNS)
