"""Updates and corrections of stored tables, compared with tables built anew from the same rows."""

from __future__ import annotations

import pytest

from compare import canonical
from rows import category_doc, docs_frame, item, raw_rows
from trendlake.operators import categories, clean, enrich, reports
from trendlake.sources import compaction, tables

RUN_TIMES = ("processed_at", "enriched_at", "computed_at")


def contents(frame):
    columns = sorted(c for c in frame.columns if c not in RUN_TIMES)
    return sorted((canonical(tuple(row)) for row in frame.select(columns).collect()), key=repr)


def check_tables(spark, root, clean_rows, docs):
    """The stored tables equal a full build from ``clean_rows`` and ``docs``."""
    mapping = categories.build_category_mapping(categories.normalize_category_docs(docs))
    enriched = enrich.enrich_trending(clean_rows, mapping)
    built = {"trending_videos": clean_rows, "enriched_trending": enriched, "trending_summary": reports.trending_summary(enriched)}
    for name, expected in built.items():
        assert contents(tables.read_table(spark, root, name)) == contents(expected), name


def landed(spark):
    first = {"ingestion_date": "2024-01-15"}
    later = {"ingestion_date": "2024-01-16", "file_key": "csv/US/2024-01-16/USvideos-000.csv"}
    last = {"ingestion_date": "2024-01-18", "file_key": "csv/US/2024-01-18/USvideos-000.csv"}
    return raw_rows(
        spark,
        first, {**first, "video_id": "v2", "views": "50"}, {**first, "video_id": "v3", "trending_date": "23.31.12", "category_id": "20"},
        {**first, "video_id": "v4", "trending_date": "bad"}, {**first, "video_id": "g1", "region": "GB"}, {**first, "video_id": None},
        # A further copy, a row that takes the lead, one without a channel, and another unreadable date.
        {**later, "views": "7"}, {**later, "video_id": "v5", "views": "900000", "category_id": "20"},
        {**later, "video_id": "v6", "channel_title": None}, {**later, "video_id": "v4", "trending_date": None},
        {**later, "video_id": "v7", "trending_date": "24.16.01", "channel_title": "ch2"},
        {**last, "video_id": "v8"}, {**last, "video_id": "v8"}, {**last, "video_id": "v2", "trending_date": "24.20.02"},
    )


def documents(spark):
    return docs_frame(
        spark,
        category_doc([item("10", "Music"), item("20", "Games")], day="2024-01-15"),
        category_doc([item("10", "Music"), item("20", "Gaming"), item("30", "News")], day="2024-01-17"),
    )


def test_small_files_are_merged_without_changing_rows(spark, work_dir):
    days = raw_rows(spark, *[{"video_id": f"v{n % 4}", "views": str(n)} for n in range(8)], {"trending_date": "bad"}, {"region": "GB"})
    path = tables.table_path(work_dir, "trending_videos")
    # Appended as they are, so that rows repeat.
    rows = clean.clean_columns(clean.cast_metrics(days))
    for appended in (rows.where("views < 4"), rows.where("views >= 4"), rows.where("region = 'US'")):
        appended.coalesce(1).write.mode("append").partitionBy("year", "month", "region").parquet(path)
    before = contents(tables.read_table(spark, work_dir, "trending_videos"))

    def files():
        return set(tables.read_table(spark, work_dir, "trending_videos").inputFiles())

    report = {(row.year, row.month, row.region): (row.row_count, row.files_before, row.files_after)
              for row in compaction.compact_table(spark, work_dir, "trending_videos").collect()}
    assert report == {(2024, 1, "US"): (16, 3, 1), (None, None, "US"): (2, 2, 1), (2024, 1, "GB"): (1, 1, 1)}
    assert contents(tables.read_table(spark, work_dir, "trending_videos")) == before
    merged = files()
    compaction.compact_table(spark, work_dir, "trending_videos")
    assert files() == merged
