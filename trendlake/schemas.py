"""Column lists and schemas of the raw inputs and the curated tables."""

from __future__ import annotations

from pyspark.sql import types as T

#: The ten regions of the feed, in their customary order.
REGIONS = ["US", "GB", "CA", "DE", "FR", "IN", "JP", "KR", "MX", "RU"]

#: Columns of a trending CSV file, in the standard header order.
CSV_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "publish_time",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "thumbnail_link",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
]

#: Columns a staged CSV file must have to be accepted.
REQUIRED_CSV_COLUMNS = ["video_id", "title", "channel_title", "category_id", "views", "likes"]

#: Columns stamped on a CSV row when it lands.
LINEAGE_COLUMNS = ["region", "ingestion_date"]

#: Landed CSV rows: the CSV columns as text plus their lineage.
LANDED_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CSV_COLUMNS + LINEAGE_COLUMNS]
)

COUNTER_COLUMNS = ["views", "likes", "dislikes", "comment_count"]
FLAG_COLUMNS = ["comments_disabled", "ratings_disabled", "video_error_or_removed"]
TEXT_COLUMNS = ["title", "channel_title", "description"]

#: Key of one trending snapshot in the fact tables.
FACT_KEY = ["video_id", "trending_date", "region"]

#: The 24 columns of ``trending_videos``.
TRENDING_VIDEOS_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "published_at",
    "tags_array",
    "tag_count",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "comments_disabled",
    "ratings_disabled",
    "video_error_or_removed",
    "description",
    "title_length",
    "description_length",
    "engagement_rate",
    "like_ratio",
    "region",
    "processed_at",
    "year",
    "month",
]

#: Columns ``enriched_trending`` adds to ``trending_videos``.
ENRICHMENT_COLUMNS = [
    "category_title",
    "days_to_trend",
    "publish_hour",
    "publish_day_of_week",
    "views_per_day",
    "trending_rank",
    "category_rank",
    "channel_trending_count",
    "views_percentile",
    "engagement_tier",
    "content_type",
    "enriched_at",
]

ENRICHED_TRENDING_COLUMNS = TRENDING_VIDEOS_COLUMNS + ENRICHMENT_COLUMNS

CATEGORY_MAPPING_COLUMNS = ["region", "category_id", "category_title", "is_assignable", "processed_at"]

GLOBAL_CATEGORIES_COLUMNS = [
    "category_id",
    "category_title",
    "available_regions",
    "is_assignable",
    "region_count",
    "processed_at",
]

TRENDING_SUMMARY_COLUMNS = [
    "region",
    "year",
    "month",
    "category_title",
    "video_count",
    "total_views",
    "avg_views",
    "avg_engagement_rate",
    "avg_days_to_trend",
    "unique_channels",
    "computed_at",
]

#: One landed category document.
LANDED_CATEGORY_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("category_count", T.IntegerType()),
        T.StructField(
            "categories",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("category_id", T.IntegerType()),
                        T.StructField("category_title", T.StringType()),
                        T.StructField("assignable", T.BooleanType()),
                        T.StructField("region", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

#: Partition layout of each curated table.
TABLE_PARTITIONS = {
    "trending_videos": ["year", "month", "region"],
    "category_mapping": ["region"],
    "global_categories": [],
    "enriched_trending": ["year", "month", "region"],
    "trending_summary": ["year", "month"],
}


_TYPES = {
    "string": T.StringType(), "date": T.DateType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def _struct(spec: str) -> T.StructType:
    """A struct from ``"name type, name type, ..."`` with the simple types of these tables."""
    fields = [item.strip().split(" ", 1) for item in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind.strip()]) for name, kind in fields])


#: Column types of the five curated tables.
TABLE_SCHEMAS = {
    "trending_videos": _struct(
        "video_id string, trending_date date, title string, channel_title string, category_id int, "
        "published_at timestamp, tags_array array<string>, tag_count int, views bigint, likes bigint, "
        "dislikes bigint, comment_count bigint, comments_disabled boolean, ratings_disabled boolean, "
        "video_error_or_removed boolean, description string, title_length int, description_length int, "
        "engagement_rate double, like_ratio double, region string, processed_at timestamp, year int, month int"
    ),
    "category_mapping": _struct(
        "region string, category_id int, category_title string, is_assignable boolean, processed_at timestamp"
    ),
    "global_categories": _struct(
        "category_id int, category_title string, available_regions array<string>, is_assignable boolean, "
        "region_count int, processed_at timestamp"
    ),
    "trending_summary": _struct(
        "region string, year int, month int, category_title string, video_count bigint, total_views bigint, "
        "avg_views double, avg_engagement_rate double, avg_days_to_trend double, unique_channels bigint, "
        "computed_at timestamp"
    ),
}
TABLE_SCHEMAS["enriched_trending"] = T.StructType(
    TABLE_SCHEMAS["trending_videos"].fields
    + _struct(
        "category_title string, days_to_trend int, publish_hour int, publish_day_of_week int, "
        "views_per_day double, trending_rank int, category_rank int, channel_trending_count bigint, "
        "views_percentile double, engagement_tier string, content_type string, enriched_at timestamp"
    ).fields
)
