"""Distributed loading and analysis of daily weather-station observations on Spark.

The package turns delivered ZIP archives of semicolon-delimited daily observations and
fixed-width station catalogues into typed Parquet tables, and runs the analyses a
climate data team needs on them: per-station statistics, listings, quality audits,
climatologies, runs, spatial neighbour checks and streaming ingest.

Layout:

* ``functions``  column expressions (trimming, cleaning, dates, moments, distances)
* ``sources``    readers: ZIP members, text lines, JSON documents, checked Parquet
* ``sinks``      table writers with atomic replace and append
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a folder of tables, one function per job
* ``streaming``  Structured Streaming jobs over landing folders of archives
"""

__version__ = "0.1.0"
