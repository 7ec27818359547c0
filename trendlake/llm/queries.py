"""The corpus jobs over a folder of tables, with the parameters they run with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import (
    exact_dedup,
    importance,
    metric_search,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
)
from trendlake.session import apply_recommended_conf
from trendlake.sources.inputs import read_feed_table

#: Hosts and paths whose pages are taken or left without asking the model.
URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, in a session that sends small batches of long texts to Python."""
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    return read_feed_table(spark, folder, name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of texts equal but for white space, and whether it stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of equal row counts."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the address of every page, by rule or by the model trained on the rules' verdicts."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document; ``tokenizers`` is the folder of vocabulary files."""
    vocabulary = token_counts.sentencepiece_vocabulary(f"{tokenizers or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary)


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as sequences of at most 4096 tokens, with a checksum in place of each piece's ids."""
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether it passes the fixed limits and the quality model."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality.judge_quality(docs, quality.fit_quality(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    docs, spans = mixing.mix_sources(read_table(spark, folder, "documents"))
    taken = spans.groupBy("row").agg(F.sum("length").alias("taken"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words or more that occur earlier."""
    found = substring_dedup.repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, one: total + one["length"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent, and the one to keep of each."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), size=3, percent=85).drop("row")


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A weight for every document by its likeness to the benchmark texts, and the quarter drawn by these weights."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors of highest inner product for every twentieth embedding, among all embeddings."""
    return metric_search.most_similar(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
