"""Order-insensitive comparison of Spark results with DuckDB results of reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("trend_rows", "raw_files", "category_docs", "file_notices")


def canonical(v):
    """A comparable, hashable form of one value: floats to 7 significant digits."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.7g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canonical(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, canonical(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(canonical(x) for x in v)
    return v


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(canonical(x) for x in r) for r in df.select(cols).collect())


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, Counter(tuple(canonical(x) for x in r) for r in rel.fetchall())


def close(a, b, rel=1e-6) -> bool:
    """Equal values, with floats compared to a relative tolerance (summation order varies)."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    return a == b


def residue_matches(only_a: list, only_b: list) -> bool:
    """True when the rows left over on each side pair up within float tolerance."""
    if len(only_a) != len(only_b):
        return False
    remaining = list(only_b)
    for row in only_a:
        match = next((i for i, other in enumerate(remaining) if close(row, other)), None)
        if match is None:
            return False
        remaining.pop(match)
    return True


def diff(spark_df, folder: str, sql: str, drop=()):
    """Empty string when equal, else a short description of the difference."""
    scols, srows = spark_rows(spark_df, drop)
    dcols, drows = duckdb_rows(folder, sql)
    if scols != list(dcols):
        return f"columns differ: {scols} vs {list(dcols)}"
    if srows == drows or residue_matches(list((srows - drows).elements()), list((drows - srows).elements())):
        return ""
    only_s = list((srows - drows).elements())[:3]
    only_d = list((drows - srows).elements())[:3]
    return (f"rows {sum(srows.values())} vs {sum(drows.values())}; "
            f"only spark {len(list((srows - drows).elements()))}: {only_s}; "
            f"only sql {len(list((drows - srows).elements()))}: {only_d}")
