"""Wide text tables (one column per year) such as the economic outlook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrastat.operators.columns import drop_unnamed


def read_wide_delimited(
    spark: SparkSession,
    path: str,
    sep: str = "\t",
    encoding: str = "UTF-8",
    multi_line: bool = False,
    keep_unnamed: bool = False,
) -> DataFrame:
    """Read a delimited table with a header, every cell as text.

    Tab-separated by default; Latin-1 and UTF-16 files need ``encoding`` (and
    UTF-16 ``multi_line=True``).  Columns the reader had to name itself (a
    blank trailing header) are dropped unless ``keep_unnamed``.  Numbers stay
    text here: parse them with :func:`terrastat.functions.parse_number`.
    """
    reader = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("multiLine", multi_line)
    )
    df = reader.csv(path)
    return df if keep_unnamed else drop_unnamed(df)
