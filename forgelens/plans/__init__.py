"""Batch jobs.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also
write tables or exports take an ``out_dir`` (see ``forgelens.sources.outputs``). Additional options are
keyword-only and are exposed as command-line flags.
"""
