"""Missed files, rejected rows, the hand-over ledger and the initial load, on small made-up files."""

from __future__ import annotations

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rows import  raw_rows
from test_file_jobs import notice, staged_zone
from trendlake.operators import recovery
from trendlake.plans import  routing
from trendlake.schemas import CSV_COLUMNS
from trendlake.sources import tables


def rejected(spark, path):
    return Counter((row.file_key, row.video_id, tuple(row.reasons)) for row in recovery.read_rejected_rows(spark, path).collect())


def test_rejected_rows_are_replaced_file_by_file(spark, work_dir):
    good, bad = ",".join(CSV_COLUMNS), "title"
    headers = [("a.csv", good), ("b.csv", good), ("c.csv", bad)]
    files = spark.createDataFrame([(f"csv/US/{name}", 9, header) for name, header in headers], "file_key string, byte_size long, header string")
    first = [{"file_key": "csv/US/a.csv", "views": "n/a"}] * 2 + [{"file_key": "csv/US/a.csv"}, {"file_key": "csv/US/b.csv", "video_id": None}]
    other = [{"file_key": "csv/US/c.csv", "ingestion_date": "2024-01-16", "views": "-1"}, {"file_key": "csv/US/d.csv", "ingestion_date": "2024-01-16"}]
    path = f"{work_dir}/rejected"
    everything = Counter({
        ("csv/US/a.csv", "v1", ("invalid_views",)): 2, ("csv/US/b.csv", None, ("missing_video_id",)): 1,
        ("csv/US/c.csv", "v1", ("invalid_views", "rejected_file")): 1, ("csv/US/d.csv", "v1", ("rejected_file",)): 1,
    })
    for _ in range(2):
        recovery.store_rejected_rows(spark, raw_rows(spark, *first, *other), files, path)
        assert rejected(spark, path) == everything
    # Only file a is delivered again, repaired; then b as well, which empties the day.
    recovery.store_rejected_rows(spark, raw_rows(spark, {"file_key": "csv/US/a.csv"}), files, path)
    del everything["csv/US/a.csv", "v1", ("invalid_views",)]
    assert rejected(spark, path) == everything
    recovery.store_rejected_rows(spark, raw_rows(spark, {"file_key": "csv/US/b.csv"}), files, path)
    del everything["csv/US/b.csv", None, ("missing_video_id",)]
    assert rejected(spark, path) == everything
    recovery.store_rejected_rows(spark, raw_rows(spark, *first, *other).limit(0), files, path)
    assert rejected(spark, path) == everything


def handed_tables(spark, root):
    facts = tables.read_table(spark, root, "trending_videos").select("video_id", "region", "views")
    mapping = tables.read_table(spark, root, "category_mapping").select("region", "category_id", "category_title")
    ledger = tables.read_table(spark, root, "routed_files").select("object_key")
    return [sorted(map(tuple, table.collect())) for table in (facts, mapping, ledger)]


def test_hand_over_resumes_where_it_stopped(spark, work_dir, monkeypatch):
    root = work_dir.split("://")[-1]
    staged_zone(f"{root}/raw")
    keys = ["csv/DE/2024-01-15/DEvideos-000.csv", "csv/GB/2024-01-15/GBvideos-000.csv", "csv/US/2024-01-15/USvideos-000.csv",
            "json/DE/2024-01-15/DE_category_id.json", "json/US/2024-01-15/US_category_id.json"]
    wanted = spark.createDataFrame([(key, key.split("/")[0]) for key in keys], "object_key string, file_type string")
    assert routing.hand_over(spark, wanted, f"{root}/raw", f"{root}/whole").count() == 5
    whole = handed_tables(spark, f"{root}/whole")

    process, calls = routing.process_files, []

    def stopping(session, taken, *places):
        process(session, taken, *places)
        calls.append([row.object_key for row in taken])
        if len(calls) == 2:
            # As if the driver was lost after the work, before the ledger entry.
            raise KeyboardInterrupt

    monkeypatch.setattr(routing, "process_files", stopping)
    with pytest.raises(KeyboardInterrupt):
        routing.hand_over(spark, wanted, f"{root}/raw", f"{root}/sliced", slice_files=2)
    assert routing.hand_over(spark, wanted, f"{root}/raw", f"{root}/sliced", slice_files=2).count() == 3
    assert calls == [keys[:2], keys[2:4], keys[2:4], keys[4:]]
    assert handed_tables(spark, f"{root}/sliced") == whole
    assert routing.hand_over(spark, wanted, f"{root}/raw", f"{root}/sliced").count() == 0


def test_missed_files_are_handed_over_once(spark, work_dir):
    root = work_dir.split("://")[-1]
    staged_zone(f"{root}/raw")
    notices = spark.createDataFrame(
        [notice("a1", "csv/US/2024-01-15/USvideos-000.csv", 10), notice("b2", "csv/GB/2024-01-15/GBvideos-000.csv", None)],
        "notice_id string, received_at string, body string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    keys = [("csv/US/2024-01-15/USvideos-000.csv", 10), ("csv/GB/2024-01-15/GBvideos-000.csv", 10), ("json/US/2024-01-15/US_category_id.json", 5),
            ("csv/US/empty.csv", 0), ("other/notes.txt", 4)]
    raw = spark.createDataFrame(keys, "file_key string, byte_size long").withColumn("landed_at", F.current_timestamp())
    missed = {row.file_key: row.reason for row in recovery.missed_files(raw, notices).collect()}
    assert missed == {keys[1][0]: "no_size", keys[2][0]: "no_notice"}
    routing.dispatch_file_events(spark, notices, f"{root}/raw", f"{root}/tables")
    assert routing.recover_missed_files(spark, raw, notices, f"{root}/raw", f"{root}/tables").count() == 2
    assert routing.recover_missed_files(spark, raw, notices, f"{root}/raw", f"{root}/tables").count() == 0
    facts, mapping, ledger = handed_tables(spark, f"{root}/tables")
    assert [row[0] for row in facts] == ["g1", "v1", "v2"] and len(mapping) == 1 and len(ledger) == 3
