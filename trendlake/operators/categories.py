"""Category documents to the ``category_mapping`` and ``global_categories`` tables.

Documents arrive as raw JSON text with their region and landing day.  They are
validated (:func:`validate_category_docs`), reshaped into the landed form
(:func:`normalize_category_docs`), flattened to one row per region and id
keeping the latest landed definition (:func:`build_category_mapping`), and
combined across regions (:func:`build_global_categories`).  The dimension is
small, but every step is still an aggregation rather than a driver loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions import (
    audit_stamp,
    document_is_valid,
    document_items,
    item_category,
    parse_document,
)
from trendlake.schemas import CATEGORY_MAPPING_COLUMNS, GLOBAL_CATEGORIES_COLUMNS

#: Landing days are ranked by their distance to this day: the latest comes first.
#: A day that does not parse ranks last.
LATEST_DAY = "9999-12-31"


def with_document_checks(docs: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc_items`` (the parsed items list) and ``valid`` to raw documents."""
    parsed = docs.withColumn("doc_items", document_items(parse_document(body)))
    return parsed.withColumn("valid", document_is_valid("doc_items"))


def validate_category_docs(docs: DataFrame) -> DataFrame:
    """Per document: ``valid`` and ``item_count`` (repeats included; NULL when invalid)."""
    checked = with_document_checks(docs)
    return checked.select(
        "file_key",
        "region",
        "valid",
        F.when(F.col("valid"), F.size("doc_items")).cast("int").alias("item_count"),
    )


def normalize_category_docs(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid documents in the landed form: region, day, category count and typed categories.

    Categories keep document order; ids become integers, titles are unchanged
    and a missing ``assignable`` is false.  Columns named in ``keep`` stay.
    """
    checked = with_document_checks(docs).where("valid")
    region = F.col("region")
    return checked.select(
        "region",
        "ingestion_date",
        F.size("doc_items").cast("int").alias("category_count"),
        F.transform("doc_items", lambda item: item_category(item, region)).alias("categories"),
        *keep,
    )


def flatten_categories(landed: DataFrame) -> DataFrame:
    """One candidate row per category element of landed documents; an empty list gives none."""
    item = F.explode("categories").alias("c")
    return landed.select("region", "ingestion_date", item).select(
        "region",
        "ingestion_date",
        F.col("c.category_id").alias("category_id"),
        F.col("c.category_title").alias("category_title"),
        F.col("c.assignable").alias("is_assignable"),
    )


def build_category_mapping(landed: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per region and category id from landed documents.

    The survivor comes from the latest ``ingestion_date``, then has the
    smallest title, then false before true.  Titles compare as exact text.
    """
    candidates = flatten_categories(landed).withColumn(
        "age_days",
        F.coalesce(F.datediff(F.lit(LATEST_DAY), F.try_to_date("ingestion_date")), F.lit(2**31 - 1)),
    )
    best = F.min(F.struct("age_days", "category_title", "is_assignable")).alias("best")
    return (
        candidates.groupBy("region", "category_id")
        .agg(best)
        .select(
            "region",
            "category_id",
            F.col("best.category_title").alias("category_title"),
            F.col("best.is_assignable").alias("is_assignable"),
            audit_stamp(now).alias("processed_at"),
        )
        .select(CATEGORY_MAPPING_COLUMNS)
    )


def build_global_categories(mapping: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """One row per (category id, title): sorted regions, any-assignable, region count."""
    regions = F.array_sort(F.collect_set("region"))
    return (
        mapping.groupBy("category_id", "category_title")
        .agg(regions.alias("available_regions"), F.bool_or("is_assignable").alias("is_assignable"))
        .withColumns(
            {
                "region_count": F.size("available_regions").cast("int"),
                "processed_at": audit_stamp(now),
            }
        )
        .select(GLOBAL_CATEGORIES_COLUMNS)
    )


def build_categories(docs: DataFrame, now: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Raw documents to both category tables: ``(category_mapping, global_categories)``."""
    mapping = build_category_mapping(normalize_category_docs(docs), now)
    return mapping, build_global_categories(mapping, now)


def category_title_changes(landed: DataFrame) -> DataFrame:
    """Each change of a category's title between consecutive documents of its region.

    A document that repeats an id contributes its smallest title for it.  The
    window spans one region and category id, which holds one row per document.
    """
    titles = flatten_categories(landed).groupBy("region", "category_id", "ingestion_date").agg(
        F.min("category_title").alias("category_title")
    )
    history = Window.partitionBy("region", "category_id").orderBy("ingestion_date")
    with_previous = titles.withColumns(
        {
            "previous_title": F.lag("category_title").over(history),
            "previous_day": F.lag("ingestion_date").over(history),
        }
    )
    changed = F.col("previous_day").isNotNull() & ~F.col("previous_title").eqNullSafe(F.col("category_title"))
    return with_previous.where(changed).select(
        "region", "category_id", "previous_day", "previous_title", "ingestion_date", "category_title"
    )
