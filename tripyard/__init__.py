"""tripyard: load and analyse taxi trip records with Spark.

The package turns raw trip files into typed tables and answers questions
about them, entirely with DataFrame and Spark SQL operations:

* ``sources``   -- scans and sinks: Parquet, CSV, gzipped monthly feeds,
  catalog tables and JDBC.
* ``functions`` -- column expressions: fingerprints, text forms, casts.
* ``operators`` -- relational building blocks: filters, dimension joins,
  feed parsing and validation, the insert-only merge.
* ``plans``     -- end-to-end jobs: snapshot and lookup loads, monthly and
  backfill loads of the trip history, and the analytical queries.
* ``streaming`` -- Structured Streaming versions of the feed ingest and of
  running counts.
"""

__all__ = ["schemas"]
