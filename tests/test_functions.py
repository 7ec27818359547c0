"""Column builders on small made-up rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trendlake import functions as tf


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def results(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_parse_integer_keeps_integer_part_and_rejects_junk(spark):
    values = ["12.7", "10.0", " 24", "-1", "n/a", "1e3", "1,234,567", "", None, "99999999999999999999", "12."]
    df = one_column(spark, values)
    assert results(df, tf.parse_integer("v")) == [12, 10, 24, -1, None, None, None, None, None, None, None]
    assert results(df, tf.parse_integer("v", "int"))[:4] == [12, 10, 24, -1]


def test_parse_flag_spellings(spark):
    df = one_column(spark, ["True", "FALSE", " yes ", "0", "1", "n", "maybe", "", None])
    assert results(df, tf.parse_flag("v")) == [True, False, True, False, True, False, None, None, None]


def test_parse_trending_date_is_year_day_month(spark):
    df = one_column(spark, ["17.14.11", "17-14-11", "18.31.02", "bad", "", None, "2024-01-15", "24.15.01xyz"])
    assert results(df, tf.parse_trending_date("v")) == [
        dt.date(2017, 11, 14), dt.date(2017, 11, 14), None, None, None, None, None, dt.date(2024, 1, 15)
    ]


def test_parse_publish_time_accepts_only_millisecond_z(spark):
    df = one_column(spark, ["2024-01-07T23:30:00.000Z", "2024-01-07T23:30:00Z", "2024-01-07 23:30:00.000Z",
                            "2024-01-07T23:30:00.000+01:00", "2024-02-30T10:00:00.000Z", "", None])
    got = results(df, F.date_format(tf.parse_publish_time("v"), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2024-01-07 23:30:00", None, None, None, None, None, None]


def test_publish_time_is_utc_whatever_the_session_zone(spark):
    df = one_column(spark, ["2024-01-07T23:30:00.000Z"]).select(tf.parse_publish_time("v").alias("published_at"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(tf.publish_hour(), tf.publish_day_of_week(),
                        tf.days_to_trend(F.lit(dt.date(2024, 1, 8)), "published_at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == (23, 1, 1)


def test_clean_text_trims_only_ascii_spaces(spark):
    df = one_column(spark, ["  a b  ", "　x　", "\tc ", None])
    assert results(df, tf.clean_text("v")) == ["a b", "　x　", "\tc", None]
    assert results(df, tf.clean_text("v", null_as_empty=True))[-1] == ""
    assert results(df, tf.text_length(tf.clean_text("v"))) == [3, 3, 2, None]


def test_parse_tags_keeps_quotes_and_empty_items(spark):
    df = one_column(spark, ['"python"|"data science"|"machine learning"', "[none]", "a||b|", None])
    tags = tf.parse_tags("v")
    assert results(df, tags) == [['"python"', '"data science"', '"machine learning"'], [], ["a", "", "b", ""], None]
    assert results(df, tf.tag_count(tags)) == [3, 0, 4, None]
    assert results(df, tf.parse_tags("v", strip_quotes=True))[0] == ["python", "data science", "machine learning"]


def test_engagement_rate_and_like_ratio(spark):
    df = spark.createDataFrame(
        [(100000, 5000, 200, 1500), (0, 5, 1, 1), (10, None, 1, 1), (10, 0, 0, 0), (9223372036854775807, 9223372036854775807, 1, 1)],
        "views long, likes long, dislikes long, comment_count long",
    )
    rates = results(df, tf.engagement_rate())
    assert rates[0] == pytest.approx(6.7)
    assert rates[1:4] == [0.0, None, 0.0]
    ratios = results(df, tf.like_ratio())
    assert ratios[0] == pytest.approx(5000 / 5200 * 100)
    assert ratios[1:4] == [pytest.approx(500 / 6), 0.0, 0.0]


def test_tiers_and_content_types_at_their_bounds(spark):
    rates = one_column(spark, [15.0, 10.0, 7.0, 5.0, 3.0, 2.0, 1.0, None], "double")
    assert results(rates, tf.engagement_tier("v")) == ["viral", "viral", "high", "high", "medium", "medium", "low", "low"]
    lengths = one_column(spark, [0, 200, 201, 1000, 1001], "int")
    assert results(lengths, tf.content_type("v")) == ["minimal", "minimal", "standard", "standard", "long_form"]


def test_views_per_day_falls_back_to_views(spark):
    df = spark.createDataFrame([(100, 4), (100, 0), (100, -2), (100, None)], "views long, days int")
    assert results(df, tf.views_per_day("views", "days")) == [25.0, 100.0, 100.0, 100.0]
