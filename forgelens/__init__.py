"""Developer, repository and issue analytics over the event archive of a code-hosting site.

``functions``  column expressions (identities, timestamps, text, HTML parsing)
``sources``    input table definitions, archive and CSV readers, outputs and exports
``operators``  DataFrame-to-DataFrame transformations
``plans``      batch jobs, each with the signature ``(spark, data_dir, ...)``
``streaming``  Structured Streaming jobs with the same signature
"""

__version__ = "0.1.0"
