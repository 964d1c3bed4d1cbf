"""newsloom: Spark DataFrame jobs for a news-article archive.

The package cleans and profiles a corpus of Chinese and English articles, ranks
title keywords, searches stored article vectors, runs a small graph network over
request star graphs, prepares chat-assistant conversations and loads raw JSONL
landing batches into the archive. Every operator is a plain function from
DataFrames to a DataFrame (or Column), so jobs compose with ``DataFrame.transform``
and Catalyst sees one declarative plan.

Layout:

* ``functions``  Column expressions and small per-batch kernels (dates, text,
  bins, vector maths, title segmentation).
* ``operators``  DataFrame-to-DataFrame operators grouped by workload.
* ``sources``    Readers and writers (Parquet tables, JSONL folders, reports).
* ``plans``      Whole jobs of ``(spark, tables_dir)`` that read the archive
  tables, run the operators and write their outputs.
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
