"""keyforge: turn streams of JSON broker records into keyed, queryable tables on Spark.

The library is a set of plain functions from DataFrame to DataFrame. The same
transforms serve batch jobs over archived records and Structured Streaming jobs
over a live source. Packages:

- ``functions``: column expressions (UTF-8 decoding, payload parsing, Base64).
- ``sources``: record streams (Kafka or archived files), files, JDBC.
- ``operators``: record, keyed-table, offset and output transforms.
- ``sinks``: idempotent table writers, the Kafka sink, external key-value stores.
- ``streaming``: micro-batch runner, stateful latest-per-key, dedup, rates.
- ``plans``: ready-made jobs that take ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "sinks", "streaming", "plans"]
