"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents or pages, and a job
``(spark, folder) -> DataFrame`` that applies it to a landed table.
"""
