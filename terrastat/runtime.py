"""Where jobs keep state and outputs that must survive a lost executor.

Intermediate tables, stream checkpoints and default output folders go to the
shared folder the cluster names in ``spark.checkpoint.dir`` (falling back to
the SQL warehouse folder), never to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, else its warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared folder for one job (``terrastat/<parts>``)."""
    return "/".join([shared_folder(spark), "terrastat", *parts])


def new_run_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return job_folder(spark, *parts, uuid.uuid4().hex)
