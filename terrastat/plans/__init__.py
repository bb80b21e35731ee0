"""Data preparation and analysis jobs.

Each module holds DataFrame-level builders (inputs in, lazy DataFrame out)
and thin jobs ``name(spark, folder, ...)`` that read the landed tables from
``folder`` and call the builders.  Where a job's result can be stated in
plain SQL, the module also carries that SQL (DuckDB dialect, tables as views
under their landed names) as a constant named after what it computes; the
tests compare the Spark job with it.
"""
