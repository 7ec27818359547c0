"""Joins of the fact table to small, derived lookup tables.

A dimension whose size does not grow with the facts (the category mapping) is
broadcast only after its row count has been measured and found under a bound.
A lookup derived from the facts themselves (per-channel counts) is not counted
up front, since that would compute the facts twice: it is a plain join, and
adaptive execution measures the shuffled sizes at run time, turning it into a
broadcast when the lookup proves small and splitting skewed keys (one channel
may hold a large share of all rows) across tasks when it does not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table, in rows, that is broadcast to every executor.  At a
#: few hundred bytes per row this stays well under the default broadcast limits.
MAX_BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                null_safe: bool = False, measure: bool = True,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``lookup`` onto ``facts`` by ``keys``.

    With ``measure`` the lookup is counted and broadcast when it has at most
    ``max_broadcast_rows`` rows; without it the choice is left to adaptive
    execution.  With ``null_safe`` the keys match NULL to NULL, so a NULL key
    is one group.  The output keeps the fact columns and adds the lookup's.
    """
    side = F.broadcast(lookup) if measure and is_small(lookup, max_broadcast_rows) else lookup
    if not null_safe:
        return facts.join(side, keys, how)
    renamed = side.select(*[F.col(k).alias(f"__lookup_{k}") for k in keys],
                          *[c for c in lookup.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [facts[k].eqNullSafe(renamed[f"__lookup_{k}"]) for k in keys])
    return facts.join(renamed, cond, how).drop(*[f"__lookup_{k}" for k in keys])
