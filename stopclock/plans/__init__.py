"""Batch jobs. Each takes a SparkSession and a feed, and returns its result as a DataFrame.

Jobs that also write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
