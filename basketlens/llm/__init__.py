"""Operators that turn a raw document corpus into training data.

Token counts and byte-level BPE, language identification, near-duplicate search on
texts and on embeddings, removal of repeated lines, personal data, licence notices,
main text of web pages, and removal of benchmark passages.  Each module offers
operators on DataFrames and one query function of ``(spark, data_dir)``.
"""
