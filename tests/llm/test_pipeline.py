"""The corpus pipeline on small tables with odd rows, whatever the number of tasks."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from made_docs import ODD, documents, sentence

import corpus_pipeline
from trendlake.llm.exact_dedup import live_digests
from trendlake.llm.mixing import mixed_documents


def stored_documents(spark, work_dir, count: int = 300):
    """Made-up documents in many small files, every third of them a copy, and what exact deduplication must keep."""
    chance = random.Random(21)
    texts = [(k, sentence(chance, 40)) for k in range(count)]
    texts += [(count + k, text + " ") for k, text in texts[::3]]
    documents(spark, texts).repartition(24).write.parquet(f"{work_dir}/documents.parquet")
    return spark.read.parquet(f"{work_dir}/documents.parquet"), Counter(text.strip() for _, text in texts[:count])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_decisions_hold_when_the_scan_is_split_otherwise(spark, work_dir, stage):
    docs, expected = stored_documents(spark, work_dir)
    kept = stage(spark, docs, work_dir)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        # As if the cluster had another number of cores when the rows are read again.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        assert Counter(row.text.strip() for row in kept.collect()) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_mixing_keeps_columns_with_any_name(spark):
    docs = documents(spark, [(k, f"word{k} and some more") for k in range(20)])
    docs = docs.withColumnsRenamed({"row": "row_number", "key": "_cuts", "size": "_row"})
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {(row.row_number, row["_cuts"], row["_row"]) for row in mixed.collect()} == {(7, "k", -1)}


def test_deleting_what_was_never_added_leaves_nothing(spark):
    changes = [(b"a", 1), (b"a", -1), (b"b", -1), (b"c", 1), (b"c", 1), (b"c", -1)]
    table = spark.createDataFrame(changes, "digest binary, change int").repartition(4)
    assert [(bytes(row.digest), row.copies) for row in live_digests(table).collect()] == [(b"c", 1)]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_whole_pipeline_on_odd_rows(spark, work_dir):
    chance = random.Random(22)
    texts = [(k, sentence(chance, 60)) for k in range(80)]
    copies = [(1000, texts[3][1]), (1001, texts[4][1] + " end"), *texts[5:7]]
    documents(spark, texts + copies + ODD).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{work_dir}/labels.parquet")
    packed = {row.doc_id for row in corpus_pipeline.run(spark, work_dir).collect()}
    assert packed <= set(range(80)) and len(packed) > 70
