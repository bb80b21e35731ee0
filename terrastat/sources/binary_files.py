"""Whole binary files through Spark's own file systems.

Python workers see no shared folder by name, so files are written by Spark's
text writer, which puts the bytes of a value out unchanged and ends each with
one line feed, and read by its binary file reader.  Formats written this way
must allow that last byte.  A file's number and size stand in its folder's
name, so an index needs a listing and no read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row ``(number long, size long, content binary)`` as a file of its own."""
    columns = ["number", "size", F.col("content").cast("string").alias("content")]
    files.select(*columns).write.partitionBy("number", "size").text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``number``, ``size``, ``path`` and ``content`` of the files in ``folder``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(folder)
    return found.select(
        F.regexp_extract("path", r"/number=(\d+)/", 1).cast("long").alias("number"),
        F.regexp_extract("path", r"/size=(\d+)/", 1).cast("long").alias("size"),
        "path",
        "content",
    )
