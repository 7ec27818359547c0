"""Changes over time and between regions, on small rows with results worked out by hand."""

from __future__ import annotations

from datetime import date

from rows import raw_rows

from trendlake.operators import movements
from trendlake.operators.clean import cast_metrics, clean_trending, filter_valid_rows
from trendlake.schemas import CSV_COLUMNS


def found(df, *names):
    return sorted((tuple(row[name] for name in names) for row in df.collect()), key=str)


def test_momentum_compares_with_the_previous_trending_day(spark):
    rows = [("v", "US", date(2024, 1, 1), 100, 5), ("v", "US", date(2024, 1, 2), 90, 7), ("v", "US", date(2024, 1, 2), 80, 8),
            ("v", "US", date(2024, 1, 5), 120, 1), ("v", "GB", date(2024, 1, 3), 9, 1), ("v", "US", None, 7, 1)]
    ranked = spark.createDataFrame(rows, "video_id string, region string, trending_date date, views long, trending_rank int")
    names = ("region", "trending_date", "gap_days", "views_change", "views_change_per_day", "rank_change")
    assert found(movements.channel_daily_momentum(ranked), *names) == sorted([
        ("US", date(2024, 1, 1), None, None, None, None), ("US", date(2024, 1, 2), 1, -10, -10.0, -2),
        ("US", date(2024, 1, 5), 3, 30, 10.0, 6), ("GB", date(2024, 1, 3), None, None, None, None),
    ], key=str)


def test_region_spread_counts_every_pair_of_regions(spark):
    clean = clean_trending(raw_rows(
        spark, {"video_id": "a"}, {"video_id": "a", "region": "GB", "trending_date": "24.18.01"}, {"video_id": "b"},
        {"video_id": "b", "region": "GB", "trending_date": "24.14.01"}, {"video_id": "c"},
        {"video_id": "d", "region": "DE"}, {"video_id": "d", "region": "US", "trending_date": "bad"},
    ))
    got = [tuple(row) for row in movements.region_spread(clean).orderBy("region_a", "region_b").collect()]
    assert got == [
        ("DE", "GB", 0, 0.0, 0, 0, 0, None), ("DE", "US", 0, 0.0, 0, 0, 0, None),
        ("GB", "US", 2, 2 / 3 * 100, 1, 1, 0, 2.0),
    ]


def test_tag_trends_look_back_one_calendar_month(spark):
    clean = clean_trending(raw_rows(
        spark, {"video_id": "a", "trending_date": "23.31.12", "tags": '"x"|x|"y"'}, {"video_id": "b", "tags": '"x"'},
        {"video_id": "c", "tags": "x|X"}, {"video_id": "a", "trending_date": "24.01.02", "tags": '"y"|""'},
    ))
    names = ("year", "month", "tag", "video_count", "trending_rows", "previous_video_count")
    assert found(movements.tag_trends(clean), *names) == [
        (2023, 12, "x", 1, 1, 0), (2023, 12, "y", 1, 1, 0),
        (2024, 1, "X", 1, 1, 0), (2024, 1, "x", 2, 2, 1), (2024, 2, "y", 1, 1, 0),
    ]


def test_revisions_are_changes_of_views_in_landing_order(spark):
    copies = [("2024-01-15", "5"), ("2024-01-15", "5"), ("2024-01-16", "5"), ("2024-01-17", "9"), ("2024-01-18", "5"), ("2024-01-19", "n/a")]
    raw = raw_rows(spark, *[{"ingestion_date": day, "views": views} for day, views in copies], {"trending_date": None, "views": "1"})
    got = found(movements.trending_revisions(filter_valid_rows(cast_metrics(raw))),
                "trending_date", "revision", "views", "views_change", "ingestion_date", "is_current")
    assert got == [
        ("24.15.01", 1, 5, None, "2024-01-15", False), ("24.15.01", 2, 9, 4, "2024-01-17", False),
        ("24.15.01", 3, 5, -4, "2024-01-18", True), (None, 1, 1, None, "2024-01-15", True),
    ]


def test_feed_gaps_join_neighbouring_days_and_count_rejected_files(spark):
    good, bad = ",".join(CSV_COLUMNS), "title"
    files = [("US", "2024-01-01", good), ("US", "2024-01-05", good), ("US", "2024-01-03", bad), ("US", "2024-01-03", bad),
             ("GB", "2024-01-02", good), ("GB", "2024-01-09", bad), ("XX", "2024-01-20", good), ("US", "2024-02-31", good)]
    rows = [(f"csv/{region}/{day}/{k}.csv", 10, header) for k, (region, day, header) in enumerate(files)]
    raw = spark.createDataFrame(rows, "file_key string, byte_size long, header string")
    gaps = movements.feed_gaps(raw, ("US", "GB", "DE"))
    jan = [date(2024, 1, day) for day in range(1, 6)]
    assert found(gaps, "region", "gap_start", "gap_end", "gap_days", "rejected_files") == sorted([
        ("US", jan[1], jan[3], 3, 2), ("GB", jan[0], jan[0], 1, 0), ("GB", jan[2], jan[4], 3, 0), ("DE", jan[0], jan[4], 5, 0),
    ], key=str)
