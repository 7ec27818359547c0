"""Readers and writers: feed tables, CSV files by header, JSON documents, curated tables."""
