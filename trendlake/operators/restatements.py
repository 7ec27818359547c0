"""How reported figures age: months that moved after their report, and videos that left the trending list.

Both start from one row per snapshot or video, so their windows span a month's
corrections of one snapshot or a region's day numbers, never a region's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import parse_trending_date
from trendlake.operators.clean import RAW_KEY


def monthly_restatements(revisions: DataFrame) -> DataFrame:
    """Per region and month: rows and views as reported at the month's end, and as they are now.

    ``revisions`` has one row per change of a snapshot's views
    (:func:`trendlake.operators.movements.trending_revisions`).  A snapshot
    that landed after the last day of its month was not reported.
    """
    dated = revisions.withColumn("day", parse_trending_date("trending_date")).where("day is not null")
    in_time = F.try_to_date("ingestion_date") <= F.last_day("day")
    snapshots = dated.groupBy(*RAW_KEY, "day").agg(
        F.max_by("views", "revision").alias("current"),
        F.max_by(F.when(in_time, F.col("views")), F.when(in_time, F.col("revision"))).alias("reported"),
    )
    reported, current = F.col("reported_views"), F.col("current_views")
    months = snapshots.groupBy("region", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.count("reported").alias("reported_rows"),
        F.coalesce(F.sum("reported"), F.lit(0)).alias("reported_views"),
        F.count(F.lit(1)).alias("current_rows"),
        F.sum("current").alias("current_views"),
        F.count_if(F.col("reported") != F.col("current")).alias("corrected_rows"),
    )
    return months.withColumn("views_change_pct", F.when(reported != 0, (current - reported) / reported * 100))


def trend_survival(clean: DataFrame) -> DataFrame:
    """Per region and number of days: the share of videos that stay on trending for longer (Kaplan-Meier estimate).

    A video that trends on its region's last day may go on, so its end is
    unknown: it counts as long as it was seen, and never as ended.
    """
    videos = clean.where("trending_date is not null").groupBy("region", "video_id").agg(
        F.min("trending_date").alias("first_day"), F.max("trending_date").alias("last_day")
    )
    ends = videos.groupBy("region").agg(F.max("last_day").alias("data_end"))
    lasted = (F.datediff("last_day", "first_day") + 1).alias("day_number")
    durations = videos.join(ends, "region").groupBy("region", lasted).agg(
        F.count(F.lit(1)).alias("videos"), F.count_if(F.col("last_day") < F.col("data_end")).alias("ended")
    )
    numbers = durations.groupBy("region").agg(F.max("day_number").alias("longest"))
    numbers = numbers.select("region", F.explode(F.sequence(F.lit(1), "longest")).alias("day_number"))
    days = numbers.join(durations, ["region", "day_number"], "left").fillna(0, ["videos", "ended"])
    up_to = Window.partitionBy("region").orderBy("day_number")
    from_on = up_to.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    days = days.withColumn("at_risk", F.sum("videos").over(from_on))
    # A product of shares is the exponential of a sum of logarithms, but for days on which everything ends.
    stays = 1 - F.col("ended") / F.col("at_risk")
    logs = F.sum(F.when(stays > 0, F.log(stays)).otherwise(0.0)).over(up_to)
    survival = F.when(F.min(stays).over(up_to) > 0, F.exp(logs)).otherwise(0.0)
    return days.select("region", "day_number", "at_risk", "ended", survival.alias("survival"))
