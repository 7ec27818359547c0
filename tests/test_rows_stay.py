"""Jobs over many rows move and sort only the rows for which that is needed."""

from __future__ import annotations

import re
from pathlib import Path

from rows import raw_rows
from test_plans import executed_plan
from trendlake.operators import clean, enrich
from trendlake.plans import queries
from trendlake.session import shared_root
from trendlake.sources import tables


def test_only_rows_with_repeated_keys_are_compared(spark, work_dir):
    copies = [
        {"video_id": "a", "views": "7", "title": "late", "ingestion_date": "2024-01-17"}, {"video_id": "a", "views": "9"},
        {"video_id": "b", "title": "same"}, {"video_id": "b", "title": "same"}, {"video_id": "b", "title": None},
        {"video_id": "c", "trending_date": None}, {"video_id": "c", "trending_date": None, "region": "GB"}, {"video_id": "d"},
    ]
    raw_rows(spark, *copies).write.parquet(f"{work_dir}/rows")
    rows = spark.read.parquet(f"{work_dir}/rows")
    expected = sorted(map(str, clean.dedupe_trending_rows(rows).collect()))
    assert len(expected) == 5
    for most in (0, 10):
        kept = clean.keep_one_copy(rows, max_repeated=most)
        assert sorted(map(str, kept.select(clean.dedupe_trending_rows(rows).columns).collect())) == expected
    assert "LeftAnti" in clean.clean_trending(rows)._jdf.queryExecution().optimizedPlan().toString()


def test_enrichment_does_not_shuffle_rows_by_channel(spark, small):
    assert not re.findall(r"Exchange hashpartitioning\([^)]*channel_title", executed_plan(queries.enriched_rows(spark, small, [])))


def test_channel_counts_joined_by_name_equal_the_broadcast_ones(spark):
    titles = ["x", "x", None, None, None, ""]
    rows = clean.clean_trending(raw_rows(spark, *[{"video_id": str(i), "channel_title": t} for i, t in enumerate(titles)]))
    results = [
        sorted(map(tuple, enrich.add_channel_trending_count(rows, most).select("video_id", "channel_trending_count").collect()))
        for most in (0, enrich.MAX_CHANNELS)
    ]
    assert results[0] == results[1] and results[0][0] == ("0", 2)


def test_ranked_rows_are_written_from_where_they_are(spark, work_dir):
    rows = spark.createDataFrame([("US", 1), ("US", 2)], "region string, category_id int").repartition(2, "category_id")
    tables.replace_table(rows.sortWithinPartitions("region"), work_dir, "category_mapping", clustered=True)
    assert tables.read_table(spark, work_dir, "category_mapping").count() == 2


def kept_folders(spark, name):
    return set(Path(shared_root(spark).removeprefix("file:")).glob(f"trendlake-{name}-*"))
