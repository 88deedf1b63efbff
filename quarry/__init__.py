"""quarry: data jobs for a retailer's order files, logs, books and weather feeds on Spark.

The package is organised by what code does:

- ``quarry.functions``: Column-to-Column expressions (text cleaning, number parsing,
  money rounding).
- ``quarry.operators``: DataFrame-to-DataFrame building blocks (filters, aggregates,
  ordering and sampling, caller-supplied Python functions).
- ``quarry.sources``: readers and sinks (Parquet tables, text, CSV, committed runs).
- ``quarry.plans``: the jobs, one module per subject; each job takes a session and the
  folder holding the input tables and returns a DataFrame.
- ``quarry.streaming``: Structured Streaming versions of the continuously updated jobs.
"""

__version__ = "0.1.0"
