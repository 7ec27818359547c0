"""Whole jobs: queries over a folder of feed tables, ingestion and the daily batch."""
