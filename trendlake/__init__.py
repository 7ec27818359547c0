"""trendlake: a PySpark engine for a daily, multi-region trending-video feed.

It validates and lands raw CSV snapshots and category JSON documents, cleans,
deduplicates and enriches them into partitioned Parquet tables, keeps them
current in batch or with Structured Streaming, and reports on top content,
engagement and category share.  Every step is a DataFrame transformation that
Catalyst plans and the cluster executes; nothing is gathered on the driver.

Packages:

* ``trendlake.functions``  Column builders: parsing, metrics, object keys.
* ``trendlake.operators``  DataFrame -> DataFrame steps: cleaning, categories,
  enrichment, ranking, reports, file checks, ingestion, upserts, monitoring.
* ``trendlake.sources``    Readers and writers: CSV by header, JSON documents,
  curated tables, the catalog and report export.
* ``trendlake.plans``      Whole jobs over a folder of input tables.
* ``trendlake.streaming``  Checkpointed incremental jobs.
"""

__version__ = "0.1.0"
