"""terrastat: country-level climate and development indicators on Spark.

The package turns landed statistical tables (indicator pulls, disaster
records, an annual panel, an adaptation index, an economic outlook,
population projections, classification sheets and map shapes) into clean
snapshots and chart-ready tables.  Every operator is a lazy
``DataFrame -> DataFrame`` function; the jobs in :mod:`terrastat.plans`
compose them and take the folder of landed tables as an argument.

Subpackages
-----------
functions   column expressions (rounding, parsing, safe ratios)
operators   DataFrame operators (latest value, lookups, reshaping, checks)
sources     readers for landed files and writers for published tables
plans       the data preparation and analysis jobs
streaming   incremental versions of the snapshot and disaster totals
"""

__version__ = "0.1.0"
