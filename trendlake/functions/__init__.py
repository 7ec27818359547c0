"""Column builders.  Each returns a Spark ``Column`` built from built-in functions only."""

from trendlake.functions.metrics import (
    audit_stamp,
    content_type,
    days_to_trend,
    engagement_rate,
    engagement_tier,
    like_ratio,
    publish_day_of_week,
    publish_hour,
    utc_wall_clock,
    views_per_day,
)
from trendlake.functions.parse import (
    clean_text,
    parse_flag,
    parse_integer,
    parse_publish_time,
    parse_tags,
    parse_trending_date,
    tag_count,
    text_length,
)
from trendlake.functions.documents import (
    document_is_valid,
    document_items,
    item_category,
    parse_document,
)

__all__ = [
    "audit_stamp",
    "clean_text",
    "content_type",
    "days_to_trend",
    "document_is_valid",
    "document_items",
    "engagement_rate",
    "engagement_tier",
    "item_category",
    "like_ratio",
    "parse_document",
    "parse_flag",
    "parse_integer",
    "parse_publish_time",
    "parse_tags",
    "parse_trending_date",
    "publish_day_of_week",
    "publish_hour",
    "tag_count",
    "text_length",
    "utc_wall_clock",
    "views_per_day",
]
