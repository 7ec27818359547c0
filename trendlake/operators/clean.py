"""Cleaning of raw trending rows into the ``trending_videos`` fact table.

The raw rows hold every value as text, exactly as delivered (see
:data:`trendlake.schemas.LANDED_CSV_SCHEMA`, plus the ``file_key`` of the file
a row came from).  Cleaning is four steps, each a plain DataFrame transform:

1. :func:`cast_metrics`: counters and the category id become integers.
2. :func:`filter_valid_rows`: rows need a video id and a non-negative view count.
3. :func:`dedupe_trending_rows`: one row per video, raw date text and region.
4. :func:`clean_trending`: typed dates and times, clean text, tags, metrics.

Validation runs before deduplication so an invalid copy never displaces a
valid one.  Deduplication is an aggregation (``min`` of a struct), not a
window: map-side partial aggregation collapses a hot group of copies on every
mapper before the shuffle, so no task ever holds a whole group.  Over many
rows only those whose key occurs more than once are compared; the others are
neither sorted nor moved (:func:`keep_one_copy`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions import (
    audit_stamp,
    clean_text,
    engagement_rate,
    like_ratio,
    parse_flag,
    parse_integer,
    parse_publish_time,
    parse_tags,
    parse_trending_date,
    tag_count,
    text_length,
)
from trendlake.schemas import COUNTER_COLUMNS, FLAG_COLUMNS, TRENDING_VIDEOS_COLUMNS
from trendlake.session import new_work_dir

#: Raw key of a snapshot: the trending date is the text as delivered.
RAW_KEY = ["video_id", "trending_date", "region"]

#: Tie-break order among copies of one key: earliest landing, then file, then views.
COPY_ORDER = ["ingestion_date", "file_key", "views"]


def cast_metrics(raw: DataFrame) -> DataFrame:
    """Parse the four counters to bigint and ``category_id`` to int; junk becomes NULL."""
    casts = {c: parse_integer(c, "bigint") for c in COUNTER_COLUMNS}
    casts["category_id"] = parse_integer("category_id", "int")
    return raw.withColumns(casts)


def parse_flags(df: DataFrame) -> DataFrame:
    """Parse the three yes/no flag texts to booleans."""
    return df.withColumns({c: parse_flag(c) for c in FLAG_COLUMNS})


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Keep rows with a video id and a parsed, non-negative view count.

    Nothing else is checked: bad dates, negative likes and odd ids pass.
    ``parsed`` must have ``views`` parsed already (see :func:`cast_metrics`).
    """
    return parsed.where(F.col("video_id").isNotNull() & (F.col("views") >= 0))


def dedupe_trending_rows(valid: DataFrame, key: list[str] | None = None,
                         order: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (default: video id, raw date text, region); NULL keys group together.

    The survivor is the smallest copy by ``order`` (default: earliest
    ``ingestion_date``, then smallest ``file_key``, then smallest ``views``),
    with all remaining columns in turn breaking any further tie, NULL last, so
    the result does not depend on partitioning.
    """
    key = key or RAW_KEY
    order = order or COPY_ORDER
    rest = [c for c in valid.columns if c not in key and c not in order]
    ranked = [part for c in rest for part in (F.isnull(c).alias(f"no_{c}"), F.col(c))]
    best = F.min(F.struct(*order, *ranked)).alias("best")
    return valid.groupBy(*key).agg(best).select(*key, *[F.col(f"best.{c}").alias(c) for c in order + rest])


#: Most repeated keys that are broadcast, as one hash of 8 bytes each.
MAX_REPEATED_KEYS = 4_000_000


def keep_one_copy(valid: DataFrame, key: list[str] | None = None, order: list[str] | None = None,
                  max_repeated: int = MAX_REPEATED_KEYS) -> DataFrame:
    """The rows of :func:`dedupe_trending_rows`, for many rows of which most have a key of their own.

    Hashes of the keys are counted first.  Rows whose hash occurs once stay
    where they are; only the others are compared.  With more than
    ``max_repeated`` repeated hashes all rows are.  ``valid`` is read three
    times and should come from storage.
    """
    hashed = valid.withColumn("key_hash", F.xxhash64(*(key or RAW_KEY)))
    path = new_work_dir(valid.sparkSession, "repeated-keys")
    hashed.groupBy("key_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key_hash").write.parquet(path)
    repeated = valid.sparkSession.read.schema("key_hash long").parquet(path)
    if repeated.count() > max_repeated:
        return dedupe_trending_rows(valid, key, order)
    repeated = F.broadcast(repeated)
    copies = hashed.join(repeated, "key_hash", "left_semi").drop("key_hash")
    single = hashed.join(repeated, "key_hash", "left_anti").drop("key_hash")
    return dedupe_trending_rows(copies, key, order).unionByName(single)


#: Columns of a staged row that say where it came from.
LINEAGE = ["file_key", "ingestion_date"]


def clean_columns(deduped: DataFrame, now: dt.datetime | None = None,
                  keep_lineage: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed, trimmed and measured columns of deduplicated valid rows, as ``trending_videos``.

    With ``keep_lineage`` the ``file_key`` and ``ingestion_date`` of each row
    follow the 24 table columns, for upserts that rank copies by them; columns
    named in ``keep`` follow as they are.
    """
    trending_date = parse_trending_date("trending_date")
    tags = parse_tags("tags")
    df = deduped.withColumns(
        {
            "parsed_date": trending_date,
            "published_at": parse_publish_time("publish_time"),
            "title": clean_text("title"),
            "channel_title": clean_text("channel_title"),
            "description": clean_text("description", null_as_empty=True),
            "tags_array": tags,
            **{c: parse_flag(c) for c in FLAG_COLUMNS},
        }
    )
    df = df.withColumns(
        {
            "tag_count": tag_count("tags_array"),
            "title_length": text_length("title"),
            "description_length": text_length("description"),
            "engagement_rate": engagement_rate(),
            "like_ratio": like_ratio(),
            "processed_at": audit_stamp(now),
            "year": F.year("parsed_date"),
            "month": F.month("parsed_date"),
        }
    )
    columns = TRENDING_VIDEOS_COLUMNS + (LINEAGE if keep_lineage else []) + list(keep)
    return df.drop("trending_date").withColumnRenamed("parsed_date", "trending_date").select(columns)


def distinct_snapshots(raw: DataFrame, dedupe: Callable[..., DataFrame] = keep_one_copy, by_day: bool = False) -> DataFrame:
    """The copy that stays of each valid raw row, every value as delivered; ``by_day`` keeps one for each landing day."""
    counted = raw.withColumn("view_count", parse_integer("views", "bigint"))
    valid = counted.where(F.col("video_id").isNotNull() & (F.col("view_count") >= 0))
    day, order = ["ingestion_date"], ["file_key", "view_count"]
    kept = dedupe(valid, RAW_KEY + day, order) if by_day else dedupe(valid, order=day + order)
    return kept.drop("view_count")


def clean_trending(raw: DataFrame, now: dt.datetime | None = None, keep_lineage: bool = False) -> DataFrame:
    """Raw trending rows to the 24-column ``trending_videos`` table.

    Rows with an unparseable trending date are kept with NULL date, year and
    month.  ``now`` fixes ``processed_at``; by default it is the run time.
    Copies are compared as delivered, and only the one that stays is parsed.
    """
    return clean_columns(cast_metrics(distinct_snapshots(raw)), now, keep_lineage)
