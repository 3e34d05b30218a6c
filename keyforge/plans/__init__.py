"""Ready-made jobs over a folder of tables stored as ``<name>.parquet``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; streaming jobs
run to completion in a fresh folder under the checkpoint root and return a
batch read of what they wrote.
"""
