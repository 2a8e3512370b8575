"""riverbed: ingestion, star-schema loading and table reconciliation on Apache Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``riverbed.operators``),
readers and writers (``riverbed.sources``), column expressions (``riverbed.functions``),
whole jobs over named tables (``riverbed.plans``) and Structured Streaming jobs
(``riverbed.streaming``).  Everything runs as Spark SQL plans; no Python code runs per row.
"""

__version__ = "0.1.0"
