"""Builders of small made-up raw rows and category documents for tests."""

from __future__ import annotations

import json

from trendlake.schemas import CSV_COLUMNS

RAW_COLUMNS = ["file_key"] + CSV_COLUMNS + ["region", "ingestion_date"]
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)

BASE = {
    "video_id": "v1", "trending_date": "24.15.01", "title": "First video", "channel_title": "ch1",
    "category_id": "10", "publish_time": "2024-01-07T23:30:00.000Z", "tags": '"a"|"b"',
    "views": "100000", "likes": "5000", "dislikes": "200", "comment_count": "1500",
    "thumbnail_link": "https://img.example.net/x.jpg", "comments_disabled": "False",
    "ratings_disabled": "False", "video_error_or_removed": "False", "description": "text",
    "region": "US", "ingestion_date": "2024-01-15", "file_key": "csv/US/2024-01-15/USvideos-000.csv",
}


def raw_rows(spark, *rows: dict):
    """Raw rows: each dict overrides the made-up base row."""
    data = [tuple({**BASE, **r}.get(c) for c in RAW_COLUMNS) for r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def category_doc(items, region="US", day="2024-01-01", key=None, raw=None):
    """A made-up category document row; ``raw`` replaces the JSON body text."""
    body = raw if raw is not None else json.dumps({"kind": "list", "items": items})
    return (key or f"json/{region}/{day}/{region}_category_id.json", region, day, body)


def item(cid, title, assignable=True):
    snippet = {"title": title} if assignable is None else {"title": title, "assignable": assignable}
    return {"kind": "category", "id": cid, "snippet": snippet}


def docs_frame(spark, *docs):
    return spark.createDataFrame(list(docs), "file_key string, region string, ingestion_date string, body string")
