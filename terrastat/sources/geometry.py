"""Map shapes landed as JSON arrays of ``[shape, code]`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.running import running_total


def read_geometry_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files holding an array of ``[geometry, code]`` arrays into
    ``file, ordinal, flourish_geom, iso_code``, one row per array line in file
    order (the header line keeps ordinal 0).

    A file is cut at its closing brackets, so a large one is read by many
    tasks and no task holds more than a line of it.  A bracket inside a text
    closes nothing: there the number of quotes before it is odd.  Layout and
    white space between lines make no difference; a file that is not such an
    array stops the job.
    """
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("_split")]
    pieces = spark.read.option("lineSep", "]").text(path).select(*place, "value")
    pieces = pieces.withColumn("_id", F.monotonically_increasing_id())
    quotes = F.length(F.regexp_replace("value", r'\\.|[^"\\]+', ""))
    order = {"order_by": ["_id"], "block": F.col("_split"), "partition_by": ["file"]}
    quoted = running_total(pieces, quotes, out="_quotes", **order)
    closes = (F.col("_quotes") % 2 == 0).cast("int")
    numbered = running_total(quoted, closes, out="_lines", **order).withColumn("ordinal", F.col("_lines") - closes)
    parts = F.array_sort(F.collect_list(F.struct("_split", "_id", "value")))
    lines = numbered.groupBy("file", "ordinal").agg(F.array_join(parts["value"], "]").alias("text"))
    # Before a line stands the outer array's opening bracket or a comma; after the last, only its closing one.
    text = F.regexp_replace("text", r"^\s*[\[,]\s*", "")
    line = F.from_json(F.concat(text, F.lit("]")), "array<string>", {"mode": "FAILFAST"})
    found = lines.where(text.startswith("[")).select("file", "ordinal", line.alias("line"))
    return found.select(
        "file",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.get("line", F.lit(0)).alias("flourish_geom"),
        F.get("line", F.lit(1)).alias("iso_code"),
    )
