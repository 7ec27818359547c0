"""Distinct channels that trended in the last days, for every day and any number of days.

Distinct counts of single days cannot be added up.  But a channel seen on some
day counts from then on until the span has passed or it is seen again, so it
enters and leaves the count on two known days.  Counting entries and exits per
day and summing them up gives exact distinct counts with one row per channel
and trending day, whatever the length of the span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths of the spans to count, in days.
SPANS = (1, 7, 30)


def channel_days(clean: DataFrame) -> DataFrame:
    """The days on which each channel trended in a region: all that the counts need of the fact table."""
    return clean.where("trending_date is not null and channel_title is not null").select(
        "region", "trending_date", "channel_title"
    ).distinct()


def active_channels(days: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per region and calendar day: distinct channels of the last 1, 7, ... days, and those never seen before.

    ``days`` comes from :func:`channel_days`.  Every day from a region's first
    to its last gets a row.
    """
    history = Window.partitionBy("region", "channel_title").orderBy("trending_date")
    seen = days.select(
        "region", "trending_date",
        F.lead("trending_date").over(history).alias("next_day"),
        (F.row_number().over(history) == 1).cast("int").alias("is_new"),
    )

    def change(day: F.Column, number: int, changed: tuple[int, ...], is_new: F.Column) -> F.Column:
        counts = [F.lit(number if span in changed else 0).alias(f"change_{span}d") for span in spans]
        return F.struct(day.alias("trending_date"), *counts, is_new.alias("is_new"))

    entry = change(F.col("trending_date"), 1, spans, F.col("is_new"))
    # `least` passes over the missing next day of a channel's last one.
    exits = [change(F.least(F.date_add("trending_date", span), F.col("next_day")), -1, (span,), F.lit(0)) for span in spans]
    changes = seen.select("region", F.inline(F.array(entry, *exits))).groupBy("region", "trending_date").agg(
        *[F.sum(f"change_{span}d").alias(f"change_{span}d") for span in spans], F.sum("is_new").alias("new_channels")
    )

    ends = days.groupBy("region").agg(F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day"))
    calendar = ends.select("region", F.explode(F.sequence("first_day", "last_day")).alias("trending_date"))
    so_far = Window.partitionBy("region").orderBy("trending_date")
    return calendar.join(changes, ["region", "trending_date"], "left").select(
        "region", "trending_date",
        *[F.coalesce(F.sum(f"change_{span}d").over(so_far), F.lit(0)).alias(f"channels_{span}d") for span in spans],
        F.coalesce("new_channels", F.lit(0)).alias("new_channels"),
    )
