"""DataFrame operators for entity x year x indicator tables.

Every operator is a pure function returning a new lazy DataFrame, so they
chain with ``DataFrame.transform``.  Key, date and measure columns are
parameters; nothing is collected to the driver apart from size checks on
small dimension tables and the first few rows of a failed validation.
"""
