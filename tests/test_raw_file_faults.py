"""Wide, repeated and rejected raw files, and documents with text around or inside them that does not belong."""

from __future__ import annotations

import json

from rows import item
from test_file_jobs import doc, write_json

from trendlake.operators.categories import validate_category_docs
from trendlake.sources import tables
from trendlake.streaming.categories import stream_categories


def test_a_document_is_one_object_whose_ids_are_text(spark):
    good = doc(item("10", "Music"))
    # Deliberately broken documents, made up for the test.
    bodies = {
        "good": good, "padded": f" \n{good}\n ", "empty list": doc(),
        "text after": good + " junk", "two objects": good + good, "list": f"[{good}]", "two in a list": f"{good},{good}",
        "numeric id": doc({**item("10", "Music"), "id": 10}), "empty": "", "missing": None,
    }
    docs = spark.createDataFrame([(name, "US", body) for name, body in bodies.items()], "file_key string, region string, body string")
    valid = {row.file_key for row in validate_category_docs(docs).where("valid").collect()}
    assert valid == {"good", "padded", "empty list"}


def test_all_documents_of_a_day_and_later_ones_count_in_the_stream(spark, work_dir):
    root = work_dir.split("://")[-1]
    source, out, checkpoint = f"{root}/source", f"{root}/tables", f"{root}/checkpoint"

    def land(name, day, *ids):
        categories = [{"category_id": k, "category_title": name, "assignable": True, "region": "US"} for k in ids]
        landed = {"region": "US", "ingestion_date": day, "category_count": len(ids), "categories": categories}
        write_json(source, f"{name}.json", json.dumps(landed))

    land("a", "2024-01-01", 1, 2, 3)
    land("b", "2024-01-01", 4)
    stream_categories(spark, source, out, checkpoint).awaitTermination()
    land("c", "2024-01-01", 5, 6)
    land("d", "2024-01-02", 1)
    stream_categories(spark, source, out, checkpoint).awaitTermination()
    mapping = {row.category_id: row.category_title for row in tables.read_table(spark, out, "category_mapping").collect()}
    assert mapping == {1: "d", 2: "a", 3: "a", 4: "b", 5: "c", 6: "c"}
