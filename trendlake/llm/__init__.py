"""Preparation of text corpora for language-model training, each step a Spark job over a table of documents.

Documents have the columns ``doc_id`` (long) and ``text`` (string); other
columns are ignored by the operators, so they may have any name.
"""
