"""DataFrame -> DataFrame steps of the trending pipeline.

``clean``       raw rows to the typed, validated, deduplicated fact table
``categories``  category documents to the two category tables
``enrich``      facts to the enriched table: titles, timing, ranks, percentiles
``reports``     aggregations and top-k reports over the enriched table
``files``       per-file checks, counts and notification routing
``ingest``      validation and status of staged files
``upsert``      append-once writes into the fact table
``monitor``     stage row counts
"""
