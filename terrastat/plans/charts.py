"""The scheduled chart refresh: rebuild every published chart table in turn.

Each run writes every chart as one CSV (with header) into a new folder
``<out>/<chart>/run=<run id>``, then appends one line with the run id and
finish time to ``<out>/run_log``.  That line is what makes the run's charts
current: a run that was stopped has no line, so readers keep the previous
run's charts until a rerun has written all of them again.  Nothing is
deleted; old runs stay until an operator clears them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.plans import access, adaptation, disasters, energy, forest, minerals, population, temperature
from terrastat.plans.indicators import COOKING, ELECTRICITY, FOREST, POPULATION
from terrastat.plans.landing import write_current_table
from terrastat.runtime import job_folder, new_run_folder
from terrastat.sources.sinks import write_csv

Job = Callable[[SparkSession, str], DataFrame]

# Charts in the order they are rebuilt.  The population-growth chart has a
# job of its own, :func:`publish_population_growth`.
CHARTS: tuple[tuple[str, Job], ...] = (
    ("temperature_change", temperature.temperature_change),
    ("climate_events", disasters.climate_events),
    ("adaptation_ranking", adaptation.adaptation_ranking),
    ("co2_per_capita_continent", energy.co2_per_capita_continent),
    ("electricity_cooking", access.electricity_cooking),
    ("renewables_share", energy.renewables_share),
    ("transition_minerals", minerals.transition_minerals),
    ("forest_area", forest.forest_area),
)

# Charts that use current indicator values, and the series they use.
INDICATOR_CHARTS = ("climate_events", "adaptation_ranking", "electricity_cooking", "forest_area")
CHART_SERIES = (POPULATION, FOREST, ELECTRICITY, COOKING)

RUN_LOG_SCHEMA = "run_id string, finished_at timestamp_ntz, analyses int"


def chart_path(out_dir: str, name: str, run_id: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}/run={run_id}"


def publish(spark: SparkSession, df: DataFrame, out_dir: str, name: str, run_id: str) -> int:
    """Write one chart table for one run and return its row count, read back
    from the written file (the charts are country-level, so this is cheap)."""
    path = chart_path(out_dir, name, run_id)
    write_csv(df, path)
    return read_chart(spark, path).count()


def read_chart(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """A written chart, as text columns unless ``schema`` types them."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    return (reader.schema(schema) if schema else reader).csv(path)


def run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finished runs: ``run_id, finished_at, analyses``."""
    return spark.read.schema(RUN_LOG_SCHEMA).option("header", True).csv(f"{out_dir.rstrip('/')}/run_log")


def current_chart(spark: SparkSession, out_dir: str, name: str, schema: str | None = None) -> DataFrame:
    """The chart as written by the latest finished run (text columns unless ``schema`` types them)."""
    last = run_log(spark, out_dir).orderBy(F.col("finished_at").desc(), F.col("run_id").desc()).first()
    if last is None:
        raise FileNotFoundError(f"no finished chart run under {out_dir}")
    return read_chart(spark, chart_path(out_dir, name, last.run_id), schema)


def rebuild(spark: SparkSession, folder: str, out_dir: str, charts: Sequence[tuple[str, Job]]) -> list[tuple[str, int]]:
    """Write all ``charts`` as one run, log it, and return their row counts."""
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    done = [(name, publish(spark, job(spark, folder), out_dir, name, run_id)) for name, job in charts]
    finished = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    line = spark.createDataFrame([(run_id, finished, len(done))], RUN_LOG_SCHEMA)
    line.coalesce(1).write.mode("append").option("header", True).csv(f"{out_dir.rstrip('/')}/run_log")
    return done


def refresh_charts(
    spark: SparkSession, folder: str, out_dir: str | None = None, current: str | None = None
) -> DataFrame:
    """Rebuild the eight chart tables from the landed tables in ``folder``.

    Returns ``analysis, output_rows``, one row per chart.  Outputs go to
    ``out_dir`` (default: ``terrastat/charts`` under the shared folder).  The
    landed pulls are reduced once for all charts, or not at all when
    ``current`` names a persisted current table.
    """
    out_dir = out_dir or job_folder(spark, "charts")
    if current is None:
        current = new_run_folder(spark, "chart_indicators")
        write_current_table(spark, folder, current, CHART_SERIES)
    jobs = [(name, partial(job, current=current) if name in INDICATOR_CHARTS else job) for name, job in CHARTS]
    return spark.createDataFrame(rebuild(spark, folder, out_dir, jobs), "analysis string, output_rows bigint")


def publish_population_growth(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the population-growth chart as one CSV, which takes the place of
    the one before, and return it as written.

    Its runs have a log of their own, so ``out_dir`` (default:
    ``terrastat/population_growth`` under the shared folder) is not that of
    the scheduled charts.
    """
    out_dir = out_dir or job_folder(spark, "population_growth")
    rebuild(spark, folder, out_dir, [("population_growth_top", population.population_growth_top)])
    schema = "Location string, `2022` double, `2050` double, change double, pop_2022 bigint, pop_2050 bigint"
    return current_chart(spark, out_dir, "population_growth_top", schema)
