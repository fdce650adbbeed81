"""Batch jobs. Each takes a SparkSession and a directory of input tables, and returns its main result.

Jobs that publish tables also take ``out_dir``. If it is omitted, they write to a new directory under the
session's ``spark.checkpoint.dir`` and log its path.
"""
