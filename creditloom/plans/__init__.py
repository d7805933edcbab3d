"""Batch jobs. Each takes a SparkSession and the source data directory, and returns its result as a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Where a job's result can be expressed in SQL, a DuckDB file of the same name is located next to its code.
"""
