"""Batch jobs. Each reads an input directory, applies operators, writes its results and returns a DataFrame.

A job takes the Spark session and ``data_dir``. Jobs that write output also take ``out_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Reruns with the same ``out_dir`` are idempotent:
nothing is written or published twice. Late-arriving requests still take effect at their event time.

The ``.sql`` file named after each job is the equivalent DuckDB query; the tests compare the two results.
"""
