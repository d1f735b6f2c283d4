"""End-to-end jobs on fleet telemetry tables.

Each job is a function that takes ``(spark, data_dir)`` plus keyword settings and returns a DataFrame.
Jobs that write output also take an ``out_dir``, which must be new unless the job is documented as resumable.
It defaults to a new directory under ``spark.checkpoint.dir``.
"""
