"""Daily ranks that stay distributed when one region-day holds a large share of all rows.

A window ranks a group inside one task, so a hot (region, trending_date)
group would be sorted by a single task.  Hot days are found first from a
cheap count per day (a bounded list: at most total rows / ``max_rows``
entries).  Days under the bound use plain windows.  Rows of hot days are
split into buckets of view ranges, cut at quantiles of the day's views from a
mergeable sketch; every bucket is ranked by its own task, and a rank is the
bucket's offset (rows of the same day in buckets with more views) plus the
rank inside the bucket.  Equal views always share a bucket, so ties and the
order by video id stay exact.  One views value holding more than a bucket's
share of a day is the only case left in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.operators.joins import lookup_join

DAY = ["region", "trending_date"]

#: Largest number of rows of one region-day ranked by one task.
MAX_DAY_ROWS = 5_000_000

#: Most buckets a hot day is split into.
MAX_BUCKETS = 4096

HOT_DAYS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("trending_date", T.DateType()),
        T.StructField("day_rows", T.LongType()),
    ]
)


def find_hot_days(days: DataFrame, max_rows: int = MAX_DAY_ROWS) -> list[tuple]:
    """(region, trending_date, rows) of the days with more than ``max_rows`` rows.

    ``days`` needs only the two day columns; any superset of the ranked rows
    gives a safe list (a day listed but not hot is still ranked exactly).
    """
    counts = days.groupBy(*DAY).agg(F.count(F.lit(1)).alias("day_rows"))
    return [tuple(r) for r in counts.where(F.col("day_rows") > max_rows).collect()]


def plain_daily_ranks(df: DataFrame, by_views_desc) -> DataFrame:
    """Trending rank, views percentile and category rank with one window shuffle."""
    df = df.withColumns(
        {
            "trending_rank": F.row_number().over(by_views_desc(*DAY)),
            "views_percentile": F.percent_rank().over(Window.partitionBy(*DAY).orderBy("views")),
        }
    )
    return df.withColumn("category_rank", F.row_number().over(by_views_desc(*DAY, "category_title")))


def bucketed_daily_ranks(df: DataFrame, buckets: int) -> DataFrame:
    """The same three columns for rows of hot days, each day split into ``buckets`` view ranges."""
    cuts = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*DAY).agg(F.array_distinct(F.percentile_approx("views", cuts, 10_000)).alias("bounds"))
    rows = lookup_join(df, bounds, DAY, "left", null_safe=True, measure=False)
    views = F.col("views")
    rows = rows.withColumn("bucket", F.size(F.filter("bounds", lambda b: b > views))).drop("bounds")

    day, ordered = Window.partitionBy(*DAY), Window.partitionBy(*DAY).orderBy("bucket")
    per_bucket = rows.groupBy(*DAY, "bucket").agg(F.count(F.lit(1)).alias("bucket_rows")).select(
        *DAY, "bucket",
        F.coalesce(F.sum("bucket_rows").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("rows_above"),
        F.coalesce(F.sum("bucket_rows").over(ordered.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
        .alias("rows_below"),
        F.sum("bucket_rows").over(day).alias("day_rows"),
    )
    cat = Window.partitionBy(*DAY, "category_title").orderBy("bucket")
    per_category = rows.groupBy(*DAY, "category_title", "bucket").agg(
        F.count(F.lit(1)).alias("n")
    ).select(
        *DAY, "category_title", "bucket",
        F.coalesce(F.sum("n").over(cat.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("cat_above"),
    )
    rows = lookup_join(rows, per_bucket, [*DAY, "bucket"], "left", null_safe=True, measure=False)
    rows = lookup_join(rows, per_category, [*DAY, "category_title", "bucket"], "left", null_safe=True,
                       measure=False)

    local = Window.partitionBy(*DAY, "bucket")
    desc = [F.desc("views"), F.asc("video_id")]
    below_in_bucket = F.rank().over(local.orderBy("views")) - 1
    rows = rows.withColumns(
        {
            "trending_rank": (F.col("rows_above") + F.row_number().over(local.orderBy(*desc))).cast("int"),
            "views_percentile": F.when(
                F.col("day_rows") > 1,
                (F.col("rows_below") + below_in_bucket) / (F.col("day_rows") - 1),
            ).otherwise(F.lit(0.0)),
            "category_rank": (
                F.col("cat_above")
                + F.row_number().over(Window.partitionBy(*DAY, "bucket", "category_title").orderBy(*desc))
            ).cast("int"),
        }
    )
    return rows.drop("bucket", "rows_above", "rows_below", "day_rows", "cat_above")


def daily_ranks(df: DataFrame, by_views_desc, hot_days: list[tuple] | None = None,
                max_rows: int = MAX_DAY_ROWS) -> DataFrame:
    """Add ``trending_rank``, ``views_percentile`` and ``category_rank``.

    ``hot_days`` lists the days over ``max_rows`` rows (see :func:`find_hot_days`);
    with none, this is exactly the plain window plan.
    """
    if not hot_days:
        return plain_daily_ranks(df, by_views_desc)
    spark: SparkSession = df.sparkSession
    hot = F.broadcast(spark.createDataFrame(hot_days, HOT_DAYS_SCHEMA))
    cond = (df["region"] == hot["region"]) & df["trending_date"].eqNullSafe(hot["trending_date"])
    largest = max(n for _, _, n in hot_days)
    buckets = min(MAX_BUCKETS, max(2, math.ceil(largest / max_rows)))
    cool = plain_daily_ranks(df.join(hot, cond, "left_anti"), by_views_desc)
    heavy = bucketed_daily_ranks(df.join(hot, cond, "left_semi"), buckets)
    return cool.unionByName(heavy)
