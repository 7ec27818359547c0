"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Settings every job of this package relies on.  The session time zone only
#: affects how timestamps print; all date and hour logic is computed in UTC.
#: Folders are listed in a few tasks, not in one task each.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the session options the jobs expect (UTC display, adaptive execution, skew joins, file listing)."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Intermediate tables, landing zones and streaming checkpoints of a run live
    below it, so that they survive the loss of any executor.  A session that
    runs on one machine gets a temporary folder if none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.split("[")[0] == "local":
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path below :func:`shared_root` for one run."""
    return f"{shared_root(spark)}/trendlake-{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A path as :func:`new_work_dir` gives it; the folder written there is removed when the block ends."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_table(spark: SparkSession, rows: list[tuple], schema: str | T.StructType) -> DataFrame:
    """A few rows as a DataFrame whose plan holds them, so that no task starts Python to read them."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {field.name: [row[i] for row in rows] for i, field in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), schema)
