"""Annual panels landed as CSV (one row per entity and year)."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.functions.numeric import parse_decimal
from terrastat.operators.columns import q

ID_COLUMNS = ("iso_code", "country", "year")

# Fields that stand for a missing value.
MISSING_FIELDS = ("", "NA", "n/a", "nan")


def files_by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under ``path``, grouped by the column names in their first
    line; the group of the first file by name comes first."""
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), "value").withColumn("_id", F.monotonically_increasing_id())
    first = lines.groupBy("file").agg(F.min_by("value", "_id").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("files")
    return {tuple(next(csv.reader([g.header.lstrip("\ufeff")]))): [unquote(f) for f in g.files] for g in groups.collect()}


def read_panel_csv(
    spark: SparkSession,
    path: str,
    measures: Sequence[str] | None = None,
    id_columns: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Read CSV panels with a header, keeping the id columns and the requested
    measures in the order requested (all columns when ``measures`` is None).

    Files may hold their columns in different orders: those with the same
    header are read together, by name, and the groups are stacked.  Names match
    exactly.  An id column or measure that some file lacks fails before any
    output; without a list, a file gives nulls for columns only others have.
    Quoted fields keep their commas, quotes, line breaks and white space;
    empty fields and ``NA``, ``n/a`` or ``nan`` are null, and so is text that
    is no number in a measure.
    """
    groups = files_by_header(spark, path)
    found = list(dict.fromkeys(name for header in groups for name in header))
    chosen = [c for c in found if c not in id_columns] if measures is None else list(measures)
    for header, files in groups.items():
        lacking = [c for c in [*id_columns, *(measures or [])] if c not in header]
        if lacking:
            raise ValueError(f"unknown panel columns {lacking} in {files[0]}; it has {list(header)}")

    def known(name: str) -> Column:
        return F.when(~q(name).isin(*MISSING_FIELDS), q(name))

    def read(header: tuple[str, ...], files: list[str]) -> DataFrame:
        schema = ", ".join("`" + name.replace("`", "``") + "` string" for name in header)
        options = {"header": True, "multiLine": True, "escape": '"'}
        raw = spark.read.options(**options).schema(schema).csv(files)
        iso, country, year = id_columns
        return raw.select(
            known(iso).alias("iso_code"),
            known(country).alias("country"),
            q(year).try_cast("int").alias("year"),
            *[parse_decimal(q(m)).alias(m) for m in chosen if m in header],
        )

    frames = [read(header, files) for header, files in groups.items()]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.select("iso_code", "country", "year", *[q(m) for m in chosen])
