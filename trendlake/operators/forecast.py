"""Forecast of a trending video's views for the next day.

Views grow fast at first and then ever slower, by about what they gained the
day before.  The next day's gain, as a share of the views so far, is therefore
a linear function of the last gain and of how long the video has been trending.
It is fitted by a regression that single wrong snapshots hardly move, and it is
applied as a column expression, so forecasting is a scan with one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Earlier snapshots of a video that a forecast may draw on.
HISTORY = 30

FEATURES = ["last_gain", "is_first", "by_age", "last_gain_by_age"]


def daily_views(clean: DataFrame) -> DataFrame:
    """The largest views of each video per region and trending day."""
    return clean.where("trending_date is not null").groupBy("video_id", "region", "trending_date").agg(
        F.max("views").alias("views")
    )


def with_history(daily: DataFrame) -> DataFrame:
    """Add what is known on each day, and ``actual_views``, those of the following calendar day.

    ``latest`` is the latest snapshot with views; a count of 0 is a gap in the
    feed, not a video that lost all its views.  ``days_ahead`` is the distance
    from it to the day to forecast.
    """
    days = Window.partitionBy("video_id", "region").orderBy("trending_date")
    snapshot = F.struct("trending_date", "views")
    known = F.collect_list(F.when(F.col("views") > 0, snapshot)).over(days.rowsBetween(-HISTORY, 0))
    rows = daily.select("*", known.alias("known"), F.row_number().over(days).alias("age"), F.lead(snapshot).over(days).alias("next"))
    rows = rows.withColumns({"latest": F.try_element_at("known", F.lit(-1)), "before": F.try_element_at("known", F.lit(-2))})
    gained = (F.col("latest.views") - F.col("before.views")) / F.col("latest.views")
    gain = gained / F.datediff("latest.trending_date", "before.trending_date")
    return rows.withColumns(
        {
            # A drop of more than everything comes from a wrong snapshot.
            "last_gain": F.coalesce(F.greatest(gain, F.lit(-1.0)), F.lit(0.0)),
            "is_first": F.col("before").isNull().cast("double"),
            "by_age": 1 / F.col("age"),
            "days_ahead": F.datediff("trending_date", "latest.trending_date") + 1,
            "actual_views": F.when(F.col("next.trending_date") == F.date_add("trending_date", 1), F.col("next.views")),
        }
    ).withColumn("last_gain_by_age", F.col("last_gain") / F.col("age")).drop("known", "before", "next", "age")


def fit_gain(history: DataFrame, before: dt.date) -> Column:
    """The next day's gain as a function of the features, learned from days before ``before`` only; 0 without any."""
    gain = F.col("actual_views") / F.col("latest.views") - 1
    # The day forecast must lie before the split as well.
    known = history.where((F.date_add("trending_date", 1) < F.lit(before)) & (F.col("actual_views") > 0) & (F.col("days_ahead") == 1))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known.withColumn("label", gain))
    if not rows.take(1):
        return F.lit(0.0)
    model = LinearRegression(loss="huber", maxIter=200).fit(rows.select("features", "label"))
    return sum((float(weight) * F.col(name) for name, weight in zip(FEATURES, model.coefficients)), F.lit(float(model.intercept)))


def forecast_next_day_views(daily: DataFrame, split: dt.date) -> DataFrame:
    """``predicted_views`` of the day after each trending day from ``split`` on, and the ``actual_views`` if there are any.

    ``daily`` comes from :func:`daily_views`.  A video that never had views is
    forecast to have none.
    """
    history = with_history(daily)
    gain = F.greatest(fit_gain(history, split), F.lit(-1.0))
    predicted = F.coalesce(F.col("latest.views") * F.pow(1 + gain, F.col("days_ahead")), F.lit(0.0))
    return history.where(F.col("trending_date") >= F.lit(split)).select(
        "video_id", "region", "trending_date", "views", predicted.alias("predicted_views"), "actual_views"
    )
