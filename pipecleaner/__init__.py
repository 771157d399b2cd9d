"""Spark-native conversion of messy pipe-delimited exports into clean JSON.

The package turns rule-catalog exports (one pipe-separated file per table,
rows sometimes broken by stray newlines, cells full of HTML and typography)
into repaired, scrubbed records, validated tables, a deduplicated entity
catalog with generated ids, and a version-gated sync that only converts
sources whose version changed.  Everything is expressed as DataFrame
operators so that Catalyst plans it and the work spreads over a cluster.

Layout:

* ``functions``  column expressions (text scrub, line shape, formatting)
* ``operators``  DataFrame to DataFrame building blocks
* ``sources``    readers and writers (parquet tables, export files, JSON)
* ``plans``      whole jobs that read tables from a folder and compose operators
* ``streaming``  the same jobs driven by Structured Streaming
"""

__version__ = "0.1.0"
