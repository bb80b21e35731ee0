"""From raw documents to packed training sequences.

Toxic documents go, then those that don't read like trusted ones, then the
boilerplate lines of each source; of every group of similar documents one
stays, and what is left is packed.  Each stage's result is written to the
shared folder and read back, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm import packing, quality_rules, similar_texts, site_lines, toxicity
from terrastat.llm.word_tokens import default_tokenizer
from terrastat.runtime import new_run_folder
from terrastat.sources.catalog import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the toxicity threshold."""
    model = toxicity.fit_labelled(docs, read_table(spark, folder, "labels"))
    return toxicity.keep_clean(docs, model).select(*COLUMNS)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    ratio = quality_rules.fit_ratio(docs, read_table(spark, folder, "labels"))
    return quality_rules.keep_good(docs, ratio).select(*COLUMNS)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that many documents of their source share."""
    return site_lines.drop_boilerplate(docs).select(*COLUMNS)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones, that with the smallest id."""
    return similar_texts.keep_one_of_each(docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their training sequence and place in it."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_quality),
    ("line dedup", drop_boilerplate),
    ("similar documents", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    store = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
