"""Documents in random order, spread over a fixed number of shards.

A two-pass external shuffle.  The first pass scatters rows into buckets by a
seeded hash, so many that one fits in a task's memory; the second puts each
bucket in random order (Fisher-Yates, Spark's ``shuffle``) and writes it.  As
every row had the same chance of every bucket, the buckets one after another
are a random order of the whole table.  Shards are equal stretches of it: their
numbers of rows differ by one at most, whatever the rows hold.

All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.operators.running import running_total
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import read_table

SHARDS = 16
SEED = 20_240_607
#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 16 << 20


def text_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8 (null: none) and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_of(place: Column, rows: int, shards: int) -> tuple[Column, Column]:
    """Shard and slot of each place in the order: the first ``rows % shards``
    shards hold one row more than the others."""
    small, larger = divmod(rows, shards)
    edge = larger * (small + 1)
    size = F.when(place < edge, small + 1).otherwise(max(small, 1))
    at = F.when(place < edge, place).otherwise(place - edge)
    shard = F.floor(at / size) + F.when(place < edge, 0).otherwise(larger)
    return shard.cast("int"), (at % size).cast("long")


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write all rows of ``docs`` to ``folder``, one subfolder ``shard=<n>`` for
    each shard, with their ``slot`` in it (from 0, without gaps).

    Rows keep all their columns; nulls, empty and repeated rows are placed like
    any others.  Rows equal in ``doc_id`` and text share a bucket.  With fewer
    rows than shards the last shards have none, and an empty table gives an
    empty folder of the same columns.
    """
    total = docs.select(F.count("*").alias("rows"), F.sum(text_bytes(F.col("text"))).alias("bytes")).first()
    buckets = max(1, -(-(total.bytes or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(buckets))
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    ends = running_total(counts, F.col("n"), ["bucket"], F.floor(F.col("bucket") / F.lit(1000)), "end")
    starts = ends.select("bucket", (F.col("end") - F.col("n")).alias("start"))
    # Sorted first, so that a lost task gives the same order again.
    rows = F.array_sort(F.collect_list(F.struct("doc_id", *[c for c in docs.columns if c != "doc_id"])))
    scattered = docs.withColumn("bucket", bucket).repartition("bucket").groupBy("bucket").agg(rows.alias("rows"))
    placed = scattered.join(starts, "bucket").select("start", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "row"))
    shard, slot = shard_of(F.col("start") + F.col("at"), total.rows, shards)
    placed.select(*[F.col("row")[c].alias(c) for c in docs.columns], shard.alias("shard"), slot.alias("slot")).write.partitionBy(
        "shard"
    ).parquet(folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each of the landed ``documents`` stands in the written shards."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    store = new_run_folder(spark, "shards")
    write_shards(docs, store)
    schema = "doc_id long, text string, slot long, shard int"
    text = F.col("text")
    return spark.read.schema(schema).parquet(store).select(
        "doc_id", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
