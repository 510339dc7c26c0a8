"""kiln: raw tables and streams to evaluated predictions, as Spark jobs.

The library is a set of ``DataFrame -> DataFrame`` operators (``kiln.operators``),
column expressions (``kiln.functions``), readers and writers (``kiln.sources``),
Structured Streaming jobs (``kiln.streaming``) and whole jobs that read the raw
tables of one domain and return a result table (``kiln.plans``).
"""

__all__ = ["session"]
