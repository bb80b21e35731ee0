"""Boilerplate lines of a site: menus, notices and footers on many of its pages.

For each site, the pages that contain a line are divided by all its pages.
Lines above a ratio are dropped wherever they stand on that site.  Pages with
equal or similar texts count once, so copies of a page, edited or not, don't
condemn its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.similar_texts import linked_texts
from terrastat.sources.catalog import read_table

#: A line on more than this share of a site's pages, and on this many at least, is boilerplate.
MAX_RATIO, MIN_PAGES = 0.02, 5
#: Line hashes that are sent to all executors at most (8 MB); beyond it the join is left to Spark.
BROADCAST_HASHES = 1_000_000


def _lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``site`` and the hashes of its boilerplate ``lines``.

    A site has at most (lines per page / ``max_ratio``) of them.  Pages without
    a site form one site of their own.  Pages of one class of similar texts
    are one page that has the lines of all; so are pages that share a menu and
    little else.
    """
    lines = F.array_distinct(F.transform(F.filter(_lines(F.col("text")), lambda line: line != ""), lambda line: F.xxhash64(line)))
    pages = docs.where("text IS NOT NULL").select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.xxhash64(F.md5(F.col("text").cast("binary"))).alias("text"),
        lines.alias("lines"),
    ).groupBy("site", "text").agg(F.first("lines").alias("lines"))
    _, texts = linked_texts(docs)
    similar = texts.where("root != node").select(F.xxhash64("node").alias("text"), F.xxhash64("root").alias("root"))
    pages = pages.join(similar, "text", "left").select("site", F.coalesce("root", "text").alias("page"), "lines")
    totals = pages.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    having = pages.select("site", "page", F.explode("lines").alias("line")).distinct().groupBy("site", "line").agg(F.count("*").alias("n"))
    common = having.where(F.col("n") >= min_pages).join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
    return common.groupBy("site").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """``docs`` without the boilerplate lines of each site, and the number of
    ``dropped_lines`` of each row.

    Every row stays.  Null texts stay null, blank lines stay, and all other
    columns pass through; an ``n_chars`` column is brought up to date.  Lines
    are compared without the spaces around them.
    """
    found = boilerplate_lines(docs, site, max_ratio, min_pages).select(
        F.col("site").alias("_site"), F.col("lines").alias("_boilerplate")
    ).checkpoint()
    hashes = found.agg(F.coalesce(F.sum(F.size("_boilerplate")), F.lit(0))).first()[0]
    columns = [c for c in docs.columns if c != "dropped_lines"]
    keyed = docs.select(*columns, F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"))
    joined = keyed.join(F.broadcast(found) if hashes <= BROADCAST_HASHES else found, "_site", "left")
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_boilerplate", F.xxhash64(F.trim(line))))
    joined = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNull(), F.split("text", "\n")).otherwise(kept))
    text = F.array_join("_kept", "\n")
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return joined.select(
        *[new[c].alias(c) if c in new else c for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size("_kept")).alias("dropped_lines"),
    )


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many documents of their source share."""
    return drop_boilerplate(read_table(spark, folder, "documents"))
