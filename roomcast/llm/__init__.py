"""Operators for preparing text corpora: deduplication, filtering, scoring, packing and archives.

Every operator takes DataFrames and returns DataFrames; the functions named
after a job take ``(spark, data_dir)`` and run their operator over the whole
tables in that folder.
"""
