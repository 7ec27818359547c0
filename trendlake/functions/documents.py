"""Column builders for category JSON documents.

A category document is one JSON object with an ``items`` list; each item has
an ``id`` (the text of an integer) and a ``snippet`` with a ``title`` and an
optional ``assignable`` flag.  Documents are parsed into Spark's VARIANT type,
which keeps the difference between an absent key and a JSON ``null`` and
rejects empty, truncated or byte-order-mark-prefixed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An item id must be the text of an integer, optionally signed and padded.
INTEGER_ID_TEXT = r"^\s*[-+]?[0-9]+\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(body: Column | str) -> Column:
    """The body parsed as VARIANT, NULL when it is not one valid JSON value.

    The parser stops after the first value, so the body is parsed as the first
    of two list elements: anything after it breaks the list or lengthens it.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(",0]")))
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    return F.when(F.size(elements) == 2, F.get(elements, F.lit(0)))


def document_items(doc: Column | str) -> Column:
    """The ``items`` list of a parsed document object; NULL when absent or not a list."""
    doc = _col(doc)
    is_object = F.schema_of_variant(doc).startswith("OBJECT")
    return F.when(is_object, F.try_variant_get(doc, "$.items", "array<variant>"))


def item_is_valid(item: Column) -> Column:
    """True when the item's id is an integer text and its snippet has a ``title`` key."""
    item_id = F.try_variant_get(item, "$.id", "string")
    is_text = F.schema_of_variant(F.try_variant_get(item, "$.id", "variant")) == "STRING"
    has_title = F.try_variant_get(item, "$.snippet.title", "variant").isNotNull()
    return F.coalesce(is_text & item_id.rlike(INTEGER_ID_TEXT) & has_title, F.lit(False))


def document_is_valid(items: Column | str) -> Column:
    """A usable document has an items list whose items are all valid; an empty list is valid."""
    items = _col(items)
    return F.coalesce(items.isNotNull() & F.forall(items, item_is_valid), F.lit(False))


def item_category(item: Column, region: Column) -> Column:
    """One typed category of an item: id as int, title unchanged, assignable (false when absent)."""
    return F.struct(
        F.trim(F.try_variant_get(item, "$.id", "string")).try_cast("int").alias("category_id"),
        F.try_variant_get(item, "$.snippet.title", "string").alias("category_title"),
        F.coalesce(F.try_variant_get(item, "$.snippet.assignable", "boolean"), F.lit(False)).alias(
            "assignable"
        ),
        region.alias("region"),
    )
