"""Job and query entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains an independent reference implementation
of each result that can be expressed in plain SQL.
"""
