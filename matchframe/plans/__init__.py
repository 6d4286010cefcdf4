"""Batch jobs, organized into one package per domain.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write
output take an `output_dir` and write named tables under it, defaulting to a new directory under
`spark.checkpoint.dir`. If a job can be expressed in SQL, a `.sql` file with the same name is kept
next to the code, and the tests compare the two results.
"""
