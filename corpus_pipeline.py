"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept, and is written as
Parquet before the next one starts, so a lost executor or a failed stage never
costs more than the stage itself.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import exact_dedup, mixing, near_dedup, packing, quality
from trendlake.llm.queries import read_table
from trendlake.llm.running import numbered
from trendlake.session import new_work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality limits or the model fitted to the labels."""
    forest = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, forest)


def _kept_rows(docs: DataFrame, decide: Callable[..., DataFrame], **options) -> DataFrame:
    """The rows of a table that ``decide`` keeps, found again by their stored numbers."""
    rows, number = numbered(docs)
    kept = decide(rows, row=number, **options).where("kept").select(F.col("row").alias(number))
    return rows.join(kept, number, "left_semi").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that differ in white space at most."""
    return _kept_rows(docs, exact_dedup.exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of their five-word shingles or more."""
    return _kept_rows(docs, near_dedup.near_duplicates, size=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take more of some sources and less of others, up to twice each document."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
