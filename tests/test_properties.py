"""Properties of the jobs, and parsers checked against plain-Python versions on generated text."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendlake import functions as tf
from trendlake.plans import queries


def generated(seed: int, alphabet: str, n: int = 600, max_len: int = 12) -> list[str | None]:
    rng = random.Random(seed)
    values: list[str | None] = [None, ""]
    for _ in range(n):
        values.append("".join(rng.choice(alphabet) for _ in range(rng.randint(1, max_len))))
    return values


def python_integer(text, bits=64):
    if text is None:
        return None
    m = re.fullmatch(r" *(-?[0-9]+)(\.[0-9]+)? *", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def python_trending_date(text):
    if text is None or len(text) < 8:
        return None
    yy, dd, mm = text[0:2], text[3:5], text[6:8]
    if not (yy.isascii() and yy.isdigit() and dd.isascii() and dd.isdigit() and mm.isascii() and mm.isdigit()):
        return None
    try:
        return dt.date(2000 + int(yy), int(mm), int(dd))
    except ValueError:
        return None


def python_tags(text):
    if text is None:
        return None
    return [] if text == "[none]" else text.split("|")


def test_parse_integer_matches_python(spark):
    values = generated(1, "0123456789 -.e,x", max_len=22) + ["9223372036854775807", "9223372036854775808", "-0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", tf.parse_integer("v").alias("n"), tf.parse_integer("v", "int").alias("i")).collect()
    for row in got:
        assert row.n == python_integer(row.v), row.v
        assert row.i == python_integer(row.v, 32), row.v


def test_parse_trending_date_matches_python(spark):
    rng = random.Random(2)
    values = generated(3, "0123456789.-/ ab", max_len=10)
    values += [f"{rng.randint(0, 99):02d}.{rng.randint(0, 35):02d}.{rng.randint(0, 14):02d}" for _ in range(600)]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", tf.parse_trending_date("v").alias("d")).collect():
        assert row.d == python_trending_date(row.v), row.v


def test_parse_tags_matches_python(spark):
    values = generated(4, 'ab |"', max_len=10) + ["[none]", "[NONE]", "|"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for row in df.select("v", tf.parse_tags("v").alias("t"), tf.tag_count(tf.parse_tags("v")).alias("c")).collect():
        expected = python_tags(row.v)
        assert row.t == expected, row.v
        assert row.c == (None if expected is None else len(expected))


def test_ranks_are_dense_and_the_category_join_keeps_every_row(spark, small):
    enriched = queries.enrich_trending(spark, small)
    assert enriched.count() == queries.clean_trending(spark, small).count()
    for rank, group in (("trending_rank", ["region", "trending_date"]),
                        ("category_rank", ["region", "trending_date", "category_title"])):
        stats = enriched.groupBy(*group).agg(
            F.count(F.lit(1)).alias("n"), F.min(rank).alias("lo"), F.max(rank).alias("hi"),
            F.count_distinct(rank).alias("distinct"),
        )
        assert stats.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("distinct") != F.col("n"))).count() == 0
    day = Window.partitionBy("region", "trending_date")
    spread = enriched.select(
        "views_percentile",
        F.min("views_percentile").over(day).alias("lo"),
        F.count(F.lit(1)).over(day).alias("n"),
    )
    assert spread.where((F.col("views_percentile") < 0) | (F.col("views_percentile") > 1)).count() == 0
    assert spread.where((F.col("n") > 1) & (F.col("lo") != 0)).count() == 0
