"""How videos, tags and the feed itself change over time and between regions.

* :func:`channel_daily_momentum`: a video's views and rank against its previous trending day.
* :func:`region_spread`: videos that two regions share, and which has them first.
* :func:`tag_trends`: monthly use of each tag, with the month before.
* :func:`trending_revisions`: corrections of a snapshot's view count.
* :func:`feed_gaps`: days on which a region delivered no usable file.

Windows here span one video, tag or snapshot after aggregation, so they hold
one row per day, month or delivery, never a region's or a day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import date_of_key, region_of_key
from trendlake.operators.clean import COPY_ORDER, RAW_KEY
from trendlake.operators.files import validate_csv_headers
from trendlake.operators.reports import percent_of
from trendlake.schemas import REGIONS

#: What a spreadsheet makes of a video id that starts like a formula.
BROKEN_ID = "#NAME?"


def channel_daily_momentum(ranked: DataFrame) -> DataFrame:
    """Per video, region and trending day: the change of views and rank since the previous such day.

    ``ranked`` has ``trending_rank`` beside the clean columns.  ``gap_days``
    is the distance to the previous day; a video's first day has no changes.
    """
    daily = ranked.where(F.col("trending_date").isNotNull()).groupBy("video_id", "region", "trending_date").agg(
        F.max("views").alias("views"), F.min("trending_rank").alias("trending_rank")
    )
    days = Window.partitionBy("video_id", "region").orderBy("trending_date")
    changes = daily.select(
        "*",
        F.lag("trending_date").over(days).alias("previous_date"),
        (F.col("views") - F.lag("views").over(days)).alias("views_change"),
        (F.lag("trending_rank").over(days) - F.col("trending_rank")).alias("rank_change"),
    ).withColumn("gap_days", F.datediff("trending_date", "previous_date"))
    return changes.select(
        "video_id", "region", "trending_date", "views", "trending_rank", "previous_date", "gap_days", "views_change",
        (F.col("views_change") / F.col("gap_days")).alias("views_change_per_day"),
        "rank_change",
    )


def region_spread(clean: DataFrame) -> DataFrame:
    """Per pair of regions: shared videos, their share of all, which region is first and the mean lag in days.

    A video contributes one row per pair of its regions, so the number of
    regions bounds the pairs, not the number of rows.
    """
    firsts = clean.where(F.col("trending_date").isNotNull()).groupBy("video_id", "region").agg(
        F.min("trending_date").alias("first_day")
    )
    totals = firsts.groupBy("region").agg(F.count(F.lit(1)).alias("videos"))
    listed = totals.agg(F.collect_list(F.struct("region", "videos")).alias("regions"))
    pairs = listed.select(F.explode("regions").alias("a"), "regions").select("a", F.explode("regions").alias("b"))
    pairs = pairs.where("a.region < b.region").select(
        F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b"),
        (F.col("a.videos") + F.col("b.videos")).alias("both_videos"),
    )

    per_video = firsts.groupBy("video_id").agg(F.collect_list(F.struct("region", "first_day")).alias("seen"))
    met = per_video.where(F.size("seen") > 1).select(F.explode("seen").alias("a"), "seen")
    met = met.select("a", F.explode("seen").alias("b")).where("a.region < b.region")
    lag = F.datediff("b.first_day", "a.first_day")
    shared = met.groupBy(F.col("a.region").alias("region_a"), F.col("b.region").alias("region_b")).agg(
        F.count(F.lit(1)).alias("shared_videos"),
        F.count_if(lag > 0).alias("a_first"),
        F.count_if(lag < 0).alias("b_first"),
        F.count_if(lag == 0).alias("same_day"),
        F.avg(F.abs(lag)).alias("avg_lag_days"),
    )
    counts = ["shared_videos", "a_first", "b_first", "same_day"]
    spread = pairs.join(shared, ["region_a", "region_b"], "left").fillna(0, counts)
    overlap = percent_of(F.col("shared_videos"), F.col("both_videos") - F.col("shared_videos"))
    return spread.select(
        "region_a", "region_b", "shared_videos", overlap.alias("overlap_pct"),
        "a_first", "b_first", "same_day", "avg_lag_days",
    )


def tag_trends(clean: DataFrame) -> DataFrame:
    """Per region, month and tag: videos, rows, mean engagement and the videos of the month before.

    Tags lose their outer double quotes and otherwise compare exactly; a tag
    repeated within a row counts once.
    """
    tags = F.array_distinct(F.transform("tags_array", lambda tag: F.btrim(tag, F.lit('"'))))
    tagged = clean.where(F.col("trending_date").isNotNull()).select(
        "region", "year", "month", "video_id", "engagement_rate", F.explode(tags).alias("tag")
    )
    monthly = tagged.where("tag <> ''").groupBy("region", "year", "month", "tag").agg(
        F.count_distinct("video_id").alias("video_count"),
        F.count(F.lit(1)).alias("trending_rows"),
        F.avg("engagement_rate").alias("avg_engagement_rate"),
    )
    number = F.col("year") * 12 + F.col("month")
    months = Window.partitionBy("region", "tag").orderBy(number)
    follows = F.lag(number).over(months) == number - 1
    previous = F.when(follows, F.lag("video_count").over(months)).otherwise(0)
    return monthly.withColumn("previous_video_count", previous.cast("bigint"))


def tag_pairs(clean: DataFrame, min_videos: int = 2) -> DataFrame:
    """Pairs of tags that at least ``min_videos`` videos have both, and how much oftener than by chance (``lift``).

    A video has every tag that any of its rows has; tags are read as in
    :func:`tag_trends`.  Pairs are made from the tags of one video.  Rows whose
    id a spreadsheet broke form one video with very many tags: it makes no
    pairs, but counts for those that another video makes.
    """
    if min_videos < 2:
        raise ValueError("min_videos must be 2 or more")
    tags = F.explode(F.transform("tags_array", lambda tag: F.btrim(tag, F.lit('"'))))
    tagged = clean.select("video_id", tags.alias("tag")).where("tag <> ''").distinct()
    videos = tagged.agg(F.count_distinct("video_id")).first()[0]
    broken = F.max(F.col("video_id") == BROKEN_ID)
    uses = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"), broken.alias("broken")).where(F.col("videos") >= min_videos)

    own = tagged.where(F.col("video_id") != BROKEN_ID).join(uses.select("tag"), "tag", "left_semi")
    lists = own.groupBy("video_id").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    first = lists.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    pairs = pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("others"))

    pairs = pairs.join(uses.toDF("tag_a", "videos_a", "broken_a"), "tag_a").join(uses.toDF("tag_b", "videos_b", "broken_b"), "tag_b")
    both = F.col("others") + (F.col("broken_a") & F.col("broken_b")).cast("long")
    lift = F.col("videos_both") * F.lit(float(videos)) / (F.col("videos_a").cast("double") * F.col("videos_b"))
    return pairs.withColumn("videos_both", both).where(F.col("videos_both") >= min_videos).select(
        "tag_a", "tag_b", "videos_both", "videos_a", "videos_b", lift.alias("lift")
    )


def trending_revisions(valid: DataFrame) -> DataFrame:
    """Each view count a snapshot had, in landing order, from valid rows with parsed ``views``.

    A snapshot is a video, raw date text and region.  A copy with the same
    views as the one before adds nothing.
    """
    copies = Window.partitionBy(*RAW_KEY).orderBy(*COPY_ORDER)
    rows = valid.select(*RAW_KEY, *COPY_ORDER).withColumn("previous", F.lag("views").over(copies))
    begun = rows.where("previous is null or previous <> views")
    return begun.select(
        *RAW_KEY,
        F.row_number().over(copies).alias("revision"),
        "views",
        (F.col("views") - F.col("previous")).alias("views_change"),
        "ingestion_date",
        "file_key",
        F.lead("views").over(copies).isNull().alias("is_current"),
    )


def feed_gaps(raw_files: DataFrame, regions: tuple[str, ...] = tuple(REGIONS)) -> DataFrame:
    """Per region: unbroken runs of days without a valid trending file, and the rejected files of those days.

    Days run from the first to the last day with a valid file in any region.
    """
    day = F.when(date_of_key("file_key").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_of_key("file_key")))
    files = validate_csv_headers(raw_files).select(region_of_key("file_key").alias("region"), day.alias("day"), "valid")
    daily = files.where(F.col("region").isin(*regions) & F.col("day").isNotNull()).groupBy("region", "day").agg(
        F.bool_or("valid").alias("delivered"), F.count_if(~F.col("valid")).alias("rejected")
    )
    span = daily.where("delivered").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    calendar = calendar.select(F.explode(F.array(*[F.lit(r) for r in regions])).alias("region"), "day")
    missing = calendar.join(daily, ["region", "day"], "left").where("not coalesce(delivered, false)")
    position = F.row_number().over(Window.partitionBy("region").orderBy("day"))
    return missing.withColumn("run", F.date_sub("day", position)).groupBy("region", "run").agg(
        F.min("day").alias("gap_start"),
        F.max("day").alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("gap_days"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected_files"),
    ).drop("run")
