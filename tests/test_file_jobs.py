"""Ingestion, landing, the daily batch, catalog, export and streams on small made-up files."""

from __future__ import annotations

import csv
import io
import json
import os

from pyspark.sql import functions as F

from rows import BASE, item
from trendlake.schemas import CSV_COLUMNS
from trendlake.sources import tables
from trendlake.streaming.categories import stream_categories


def write_csv(root, key, header, rows):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    buf = io.StringIO()
    writer = csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="\n")
    buf.write(",".join(header) + "\n")
    for r in rows:
        writer.writerow([{**BASE, **r}.get(c) or "" for c in header])
    with open(path, "w", encoding="utf-8") as f:
        f.write(buf.getvalue())


def write_json(root, key, body):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)


def doc(*items):
    return json.dumps({"kind": "list", "items": list(items)})


def staged_zone(root):
    """Made-up staged files: good, reordered, missing a column, bad JSON, strays."""
    write_csv(root, "csv/US/2024-01-15/USvideos-000.csv", CSV_COLUMNS,
              [{"video_id": "v1", "description": 'line one\nline "two"'}, {"video_id": "v2", "views": "7"}])
    write_csv(root, "csv/GB/2024-01-15/GBvideos-000.csv", list(reversed(CSV_COLUMNS)) + ["channel_id"],
              [{"video_id": "g1", "region": "GB"}])
    write_csv(root, "csv/DE/2024-01-15/DEvideos-000.csv", [c for c in CSV_COLUMNS if c != "likes"],
              [{"video_id": "d1"}])
    write_json(root, "json/US/2024-01-15/US_category_id.json", doc(item("10", "Music")))
    # A deliberately truncated document, made up for the test.
    write_json(root, "json/GB/2024-01-15/GB_category_id.json", '{"items": [')
    write_json(root, "json/DE/2024-01-15/DE_category_id.json", doc(item("10", "Musik")))
    write_json(root, "other/notes.txt", "not routed")
    write_json(root, "json/US/2024-01-15/stray.csv", "video_id\nx\n")


def test_export_round_trip(spark, work_dir):
    df = spark.createDataFrame([("US", 1, 'a "quoted"\ntitle', 1.5)], "region string, trending_rank int, title string, x double")
    tables.export_report(df, f"{work_dir}/results")
    assert tables.read_report(spark, f"{work_dir}/results", df.schema).collect() == df.collect()


def test_category_stream_rebuilds_both_tables(spark, work_dir):
    root = work_dir.split("://")[-1]
    source, out, checkpoint = f"{root}/source", f"{root}/tables", f"{root}/checkpoint"
    landed = {"region": "US", "ingestion_date": "2024-01-01", "category_count": 1,
              "categories": [{"category_id": 10, "category_title": "Music", "assignable": True, "region": "US"}]}
    write_json(source, "US/2024-01-01.json", json.dumps(landed))
    stream_categories(spark, source, out, checkpoint).awaitTermination()
    later = {**landed, "ingestion_date": "2024-01-15",
             "categories": [{"category_id": 10, "category_title": "Musik", "assignable": False, "region": "US"}]}
    write_json(source, "US/2024-01-15.json", json.dumps(later))
    stream_categories(spark, source, out, checkpoint).awaitTermination()
    stream_categories(spark, source, out, checkpoint).awaitTermination()
    mapping = tables.read_table(spark, out, "category_mapping").collect()
    assert [(r.category_id, r.category_title, r.is_assignable) for r in mapping] == [(10, "Musik", False)]
    assert tables.read_table(spark, out, "global_categories").count() == 1
    assert tables.read_table(spark, out, "category_documents").count() == 2


def test_routing_and_skipped_records_partition_all_records(spark, small):
    from trendlake.operators import files
    from trendlake.sources import inputs

    notices = inputs.file_notices(spark, small)
    records = files.notice_records(notices)
    routed = files.route_file_events(notices)
    skipped = files.skipped_file_events(notices)
    kept = records.where((F.col("byte_size") != 0) & F.col("object_key").rlike(r"^(csv/.*\.csv|json/.*\.json)$"))
    assert routed.count() == kept.select("object_key").distinct().count()
    assert skipped.count() + kept.count() == records.count()
    assert {r.reason for r in skipped.collect()} <= {"empty", "unsupported"}


def notice(notice_id, key, size):
    # A made-up object-created notification for the test.
    record = {"eventName": "ObjectCreated:Put", "s3": {"bucket": {"name": "raw"}, "object": {"key": key, "size": size}}}
    return (notice_id, "2024-01-15 05:00:00", json.dumps({"Records": [record]}))


def test_dispatch_hands_each_routed_file_over_once(spark, work_dir):
    from trendlake.plans.routing import dispatch_file_events

    root = work_dir.split("://")[-1]
    staged_zone(f"{root}/raw")
    notices = spark.createDataFrame(
        [
            notice("a1", "csv/US/2024-01-15/USvideos-000.csv", 10),
            notice("a1", "csv/US/2024-01-15/USvideos-000.csv", 10),
            notice("b2", "json/US/2024-01-15/US_category_id.json", 10),
            notice("c3", "csv/US/empty.csv", 0),
            notice("d4", "other/notes.txt", 5),
        ],
        "notice_id string, received_at string, body string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    first = dispatch_file_events(spark, notices, f"{root}/raw", f"{root}/tables")
    assert sorted(r.file_type for r in first.collect()) == ["csv", "json"]
    again = dispatch_file_events(spark, notices, f"{root}/raw", f"{root}/tables")
    assert again.count() == 0
    facts = tables.read_table(spark, f"{root}/tables", "trending_videos")
    assert sorted(r.video_id for r in facts.collect()) == ["v1", "v2"]
    mapping = tables.read_table(spark, f"{root}/tables", "category_mapping").collect()
    assert [(r.region, r.category_id, r.category_title) for r in mapping] == [("US", 10, "Music")]


def test_registration_merges_added_columns_and_finds_new_partitions(spark, work_dir):
    from trendlake.schemas import TABLE_PARTITIONS

    def small_table(name, extra=False, region="US"):
        cols = {"year": 2024, "month": 1, "region": region, "value": 1}
        if extra:
            cols["added"] = "x"
        keep = [c for c in cols if c in TABLE_PARTITIONS[name] or c in ("value", "added")]
        df = spark.createDataFrame([tuple(cols[c] for c in keep)], ", ".join(
            f"{c} {'int' if isinstance(cols[c], int) else 'string'}" for c in keep))
        writer = df.write.mode("append")
        if TABLE_PARTITIONS[name]:
            writer = writer.partitionBy(*TABLE_PARTITIONS[name])
        writer.parquet(tables.table_path(work_dir, name))

    for name in tables.TABLES:
        small_table(name)
    tables.register_tables(spark, work_dir, "merge_test")
    small_table("trending_summary", extra=True)
    small_table("trending_videos", region="GB")
    tables.register_tables(spark, work_dir, "merge_test")
    assert "added" in spark.table("merge_test.trending_summary").columns
    inventory = {r.table_name: (r.partition_count, r.row_count) for r in tables.table_inventory(spark, "merge_test").collect()}
    assert inventory["trending_videos"] == (2, 2)
    assert inventory["trending_summary"] == (1, 2)


def test_notification_keys_are_url_decoded(spark):
    from trendlake.operators import files

    notices = spark.createDataFrame(
        [
            notice("e1", "csv/DE/2024-01-15/DEvideos+%28copy+1%29.csv", 10),
            notice("e2", "csv/FR/2024-01-15/bad%ZZname.csv", 10),
            notice("e3", "json/KR/KR_category_id.json", None),
        ],
        "notice_id string, received_at string, body string",
    ).withColumn("received_at", F.to_timestamp("received_at"))
    routed = {r.object_key: r for r in files.route_file_events(notices).collect()}
    assert set(routed) == {"csv/DE/2024-01-15/DEvideos (copy 1).csv", "csv/FR/2024-01-15/bad%ZZname.csv"}
    assert routed["csv/DE/2024-01-15/DEvideos (copy 1).csv"].file_date == "2024-01-15"
    skipped = {r.object_key: r.reason for r in files.skipped_file_events(notices).collect()}
    assert skipped == {"json/KR/KR_category_id.json": "empty"}
