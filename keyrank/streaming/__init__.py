"""Structured Streaming jobs and the stores they keep their results in.

Sources are landing folders of Parquet files with a fixed schema, read with
``readStream``; every job takes a checkpoint folder, so a stopped job resumes
where it stopped.  Exactly-once output comes from Spark's file sink (its
metadata log commits each micro-batch once) or, for results that change over
time, from versioned stores written per micro-batch and read back at their
latest complete version.
"""
