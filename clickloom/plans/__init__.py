"""Runnable jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Most jobs have a matching ``<JOB>_SQL`` constant: an equivalent DuckDB reference query, written for
readability rather than scale. It documents the job, and the tests compare the two results.

Jobs that write output take an ``output_dir``, which defaults to a directory under
``spark.checkpoint.dir``.
"""
