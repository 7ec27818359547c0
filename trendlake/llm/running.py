"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.session import new_work_dir, shared_root


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the cluster's shared checkpoint folder."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(rows.sparkSession))
    return rows.checkpoint()


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, and the name of the column that holds it.

    Row numbers that are computed anew in every scan depend on how Spark splits
    the files, and so on the number of cores.  Stored ones stay, so decisions
    can be joined back to the rows they were made for.
    """
    name = "row_number"
    while name in docs.columns:
        name += "_"
    path = new_work_dir(docs.sparkSession, "rows")
    docs.withColumn(name, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path), name


def row_number(stored: str | None) -> Column:
    """The column ``stored`` that :func:`numbered` added, or else the place of a row in this scan, as ``row``."""
    return (F.monotonically_increasing_id() if stored is None else F.col(stored)).alias("row")


def with_running_total(rows: DataFrame, group: str, cell: Column, order: list[str], size: Column) -> DataFrame:
    """Add ``total_before``: the sum of ``size`` over the rows of the same group that come first.

    Rows of a group are ordered by ``cell``, then by ``order``.  Only the rows
    of one cell are sorted together; cells are linked by their sums, of which
    there is one row each.  Choose a cell that spreads a group's rows evenly
    over a few thousand values, so that a group with a third of all rows is
    still handled by many tasks.
    """
    rows = rows.withColumn("_cell", cell).withColumn("_size", size)
    sums = rows.groupBy(group, "_cell").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_group"),
        F.col("_cell").alias("_start_cell"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_inside", F.coalesce(F.sum("_size").over(inside), F.lit(0)))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_start_cell"))
    return ranked.join(starts, same).withColumn("total_before", F.col("_start") + F.col("_inside")).drop(
        "_cell", "_size", "_group", "_start_cell", "_start", "_inside"
    )
