"""Engagement metrics, timing columns and classifications of a trending row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Engagement tiers: a rate at or above the bound gets the tier, checked top down.
ENGAGEMENT_TIERS = [(10.0, "viral"), (5.0, "high"), (2.0, "medium")]
LOWEST_TIER = "low"

#: Content types: a description longer than the bound gets the type, checked top down.
CONTENT_TYPES = [(1000, "long_form"), (200, "standard")]
SHORTEST_CONTENT = "minimal"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_rate(likes="likes", dislikes="dislikes", comments="comment_count", views="views") -> Column:
    """``(likes + dislikes + comments) / views * 100`` when views > 0, else 0.0.

    With views > 0 a NULL counter gives NULL.  The division comes before the
    multiplication, so the value matches a step-by-step computation exactly.
    Counters are summed as doubles: exact below 2**53 and never overflowing.
    """
    likes, dislikes, comments, views = (_col(c).cast("double") for c in (likes, dislikes, comments, views))
    return F.when(views > 0, (likes + dislikes + comments) / views * 100).otherwise(F.lit(0.0))


def like_ratio(likes="likes", dislikes="dislikes") -> Column:
    """``likes / (likes + dislikes) * 100`` when the sum is positive, else 0.0 (also for NULLs)."""
    likes, dislikes = _col(likes).cast("double"), _col(dislikes).cast("double")
    total = likes + dislikes
    return F.when(total > 0, likes / total * 100).otherwise(F.lit(0.0))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a timestamp without zone.

    Hours, weekdays and dates taken from it do not depend on the session zone.
    """
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def days_to_trend(trending_date="trending_date", published_at="published_at") -> Column:
    """Calendar days from the UTC publish date to the trending day; NULL if either is NULL."""
    return F.datediff(_col(trending_date), F.to_date(utc_wall_clock(published_at)))


def publish_hour(published_at="published_at") -> Column:
    """UTC hour of day of publishing, 0 to 23."""
    return F.hour(utc_wall_clock(published_at))


def publish_day_of_week(published_at="published_at") -> Column:
    """UTC weekday of publishing, 1 for Sunday through 7 for Saturday."""
    return F.dayofweek(utc_wall_clock(published_at))


def views_per_day(views="views", days="days_to_trend") -> Column:
    """``views / days`` when days > 0; otherwise (0, negative, NULL) the views as a double."""
    views, days = _col(views), _col(days)
    return F.when(days > 0, views / days).otherwise(views.cast("double"))


def engagement_tier(rate: Column | str = "engagement_rate") -> Column:
    """viral, high, medium or low by inclusive lower bounds; NULL is low."""
    rate = _col(rate)
    expr = None
    for bound, name in ENGAGEMENT_TIERS:
        expr = F.when(rate >= bound, name) if expr is None else expr.when(rate >= bound, name)
    return expr.otherwise(LOWEST_TIER)


def content_type(description_length: Column | str = "description_length") -> Column:
    """long_form, standard or minimal by description length (strictly above the bound)."""
    n = _col(description_length)
    expr = None
    for bound, name in CONTENT_TYPES:
        expr = F.when(n > bound, name) if expr is None else expr.when(n > bound, name)
    return expr.otherwise(SHORTEST_CONTENT)


def audit_stamp(now: dt.datetime | None = None) -> Column:
    """The run time: ``now`` if given, else the query's current timestamp."""
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
