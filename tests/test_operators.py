"""Cleaning, categories and enrichment operators on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rows import category_doc, docs_frame, item, raw_rows
from trendlake.operators import categories, clean, enrich


def test_validation_runs_before_dedupe_and_earliest_valid_copy_wins(spark):
    raw = raw_rows(
        spark,
        {"views": "-1", "ingestion_date": "2024-01-14", "file_key": "a"},
        {"views": "300", "ingestion_date": "2024-01-16", "file_key": "b"},
        {"views": "200", "ingestion_date": "2024-01-15", "file_key": "c"},
        {"video_id": None},
        {"views": "n/a", "video_id": "v2"},
        {"views": "0", "video_id": "v3"},
    )
    out = clean.clean_trending(raw).orderBy("video_id").collect()
    assert [(r.video_id, r.views) for r in out] == [("v1", 200), ("v3", 0)]


def test_raw_date_texts_are_different_keys_and_bad_dates_stay(spark):
    raw = raw_rows(spark, {"trending_date": "24.15.01"}, {"trending_date": "24-15-01"},
                   {"trending_date": "bad"}, {"trending_date": None})
    out = clean.clean_trending(raw)
    assert out.count() == 4
    assert out.where(F.col("trending_date").isNull()).count() == 2
    assert out.where(F.col("year").isNull()).count() == 2


def test_clean_columns(spark):
    raw = raw_rows(spark, {"title": "  Padded  ", "description": None, "tags": "[none]",
                           "comments_disabled": "yes", "category_id": " 24"})
    row = clean.clean_trending(raw, now=dt.datetime(2024, 2, 1)).first()
    assert row.title == "Padded" and row.title_length == 6
    assert row.description == "" and row.description_length == 0
    assert row.tags_array == [] and row.tag_count == 0
    assert row.comments_disabled is True and row.category_id == 24
    assert (row.year, row.month, row.trending_date) == (2024, 1, dt.date(2024, 1, 15))
    assert row.processed_at == dt.datetime(2024, 2, 1)
    assert len(row) == 24


def test_category_document_validation(spark):
    # Made-up documents for the test, several deliberately broken (empty, truncated, byte-order mark).
    docs = docs_frame(
        spark,
        category_doc([item("10", "Music")], key="ok"),
        category_doc([], key="empty-list"),
        category_doc(None, key="empty-body", raw=""),
        category_doc(None, key="truncated", raw='{"items": [{"id": "1"'),
        category_doc(None, key="bom", raw='﻿{"items": []}'),
        category_doc(None, key="no-items", raw='{"kind": "list"}'),
        category_doc([item("abc", "X")], key="bad-id"),
        category_doc([{"id": "3", "snippet": {"assignable": True}}], key="no-title"),
        category_doc([item("1", "A"), item("1", "B")], key="repeat"),
    )
    got = {r.file_key: (r.valid, r.item_count) for r in categories.validate_category_docs(docs).collect()}
    assert got == {
        "ok": (True, 1), "empty-list": (True, 0), "empty-body": (False, None), "truncated": (False, None),
        "bom": (False, None), "no-items": (False, None), "bad-id": (False, None), "no-title": (False, None),
        "repeat": (True, 2),
    }


def test_mapping_keeps_latest_definition_then_smallest_title(spark):
    docs = docs_frame(
        spark,
        category_doc([item("10", "Music"), item("20", "Gaming", None)], day="2024-01-01"),
        category_doc([item("10", "Musik"), item("10", "Muzak")], day="2024-01-15"),
        category_doc([item("10", "Music ")], region="GB", day="2024-01-01"),
    )
    mapping, global_ = categories.build_categories(docs)
    got = {(r.region, r.category_id): (r.category_title, r.is_assignable) for r in mapping.collect()}
    assert got == {("US", 10): ("Musik", True), ("US", 20): ("Gaming", False), ("GB", 10): ("Music ", True)}
    pairs = {(r.category_id, r.category_title): (r.available_regions, r.region_count) for r in global_.collect()}
    assert pairs == {(10, "Musik"): (["US"], 1), (20, "Gaming"): (["US"], 1), (10, "Music "): (["GB"], 1)}


def test_enrichment_keeps_rows_and_ranks_densely(spark):
    raw = raw_rows(
        spark,
        {"video_id": "a", "views": "5000000"},
        {"video_id": "b", "views": "3000000"},
        {"video_id": "c", "views": "8000000"},
        {"video_id": "d", "views": "3000000", "category_id": "99"},
        {"video_id": "e", "views": "1", "channel_title": None, "region": "GB"},
        {"video_id": "f", "views": "1", "channel_title": None, "region": "GB", "category_id": None},
    )
    mapping = categories.build_category_mapping(
        categories.normalize_category_docs(docs_frame(spark, category_doc([item("10", "Music")])))
    )
    out = enrich.enrich_trending(clean.clean_trending(raw), mapping).collect()
    assert len(out) == 6
    by_id = {r.video_id: r for r in out}
    assert [by_id[v].trending_rank for v in "abcd"] == [2, 3, 1, 4]
    assert by_id["d"].category_title is None and by_id["d"].category_rank == 1
    assert [by_id[v].category_rank for v in "abc"] == [2, 3, 1]
    assert by_id["b"].views_percentile == by_id["d"].views_percentile == 0.0
    assert by_id["c"].views_percentile == 1.0
    assert by_id["e"].channel_trending_count == 2 and by_id["a"].channel_trending_count == 4
    assert {by_id["e"].views_percentile, by_id["f"].views_percentile} == {0.0}


def test_percentile_of_seven_views(spark):
    views = [1000, 5000, 10000, 50000, 100000, 500000, 1000000]
    raw = raw_rows(spark, *[{"video_id": f"v{i}", "views": str(v)} for i, v in enumerate(views)])
    mapping = categories.build_category_mapping(
        categories.normalize_category_docs(docs_frame(spark, category_doc([item("10", "Music")])))
    )
    out = enrich.enrich_trending(clean.clean_trending(raw), mapping).orderBy("views").collect()
    assert [r.views_percentile for r in out] == [i / 6 for i in range(7)]


def test_result_does_not_depend_on_input_partitioning(spark, small):
    from trendlake.sources import inputs

    raw = inputs.trend_rows(spark, small)
    one = clean.clean_trending(raw.coalesce(1), now=dt.datetime(2024, 1, 1))
    many = clean.clean_trending(raw.repartition(7, "title"), now=dt.datetime(2024, 1, 1))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_bucketed_ranks_equal_plain_windows(spark, small):
    from trendlake.operators import ranking
    from trendlake.sources import inputs

    docs = categories.normalize_category_docs(inputs.category_docs(spark, small))
    mapping = categories.build_category_mapping(docs)
    cleaned = clean.clean_trending(inputs.trend_rows(spark, small))
    cols = ["region", "trending_date", "category_title", "video_id", "views",
            "trending_rank", "category_rank", "views_percentile"]
    plain = enrich.enrich_trending(cleaned, mapping).select(cols)

    every_day_split = ranking.bucketed_daily_ranks(enrich.join_categories(cleaned, mapping), buckets=4)
    assert plain.exceptAll(every_day_split.select(cols)).count() == 0
    assert every_day_split.select(cols).exceptAll(plain).count() == 0

    hot = ranking.find_hot_days(cleaned.select(*ranking.DAY), max_rows=3)
    assert hot
    mixed = enrich.enrich_trending(cleaned, mapping, hot_days=hot).select(cols)
    assert mixed.exceptAll(plain).count() == 0 and plain.exceptAll(mixed).count() == 0
