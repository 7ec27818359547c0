"""Text survives landing, report export and key decoding unchanged."""

from __future__ import annotations

import json

from trendlake.operators.files import notice_records
from trendlake.sources.tables import export_report, read_report


def test_exported_reports_keep_empty_text_null_and_white_space(spark, work_dir):
    rows = [(1, ""), (2, None), (3, " \tx\n "), (4, 'a,"b"'), (None, "last")]
    report = spark.createDataFrame(rows, "n int, title string")
    export_report(report, f"{work_dir}/report")
    found = read_report(spark, f"{work_dir}/report", report.schema).collect()
    assert sorted(map(tuple, found), key=str) == sorted(rows, key=str)


def test_one_bad_escape_leaves_the_rest_of_a_key_decoded(spark):
    body = json.dumps({"Records": [{"s3": {"bucket": {"name": "b"}, "object": {"key": "csv/a+b%20c%ZZ.csv", "size": 1}}}]})
    notices = spark.createDataFrame([("n1", body, "2024-01-01")], "notice_id string, body string, received_at string")
    assert [row.object_key for row in notice_records(notices).collect()] == ["csv/a b c%ZZ.csv"]
