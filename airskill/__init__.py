"""Verify air-quality forecasts against station measurements on Apache Spark.

``functions``  column expressions
``operators``  DataFrame transformations
``sources``    feeds, documents, files and stored tables
``jobs``       batch jobs that keep a warehouse up to date
``streaming``  Structured Streaming jobs
``plans``      predefined queries over a directory of Parquet tables
``llm``        text corpus preprocessing (no other package depends on it)
"""

__version__ = "0.3.0"
