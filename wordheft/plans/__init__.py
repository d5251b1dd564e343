"""Named jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write files also take an
``output`` directory, which defaults to scratch space. Where a job's result can be expressed in
SQL, a constant next to the job holds the equivalent DuckDB query, and the tests compare the two.
"""
