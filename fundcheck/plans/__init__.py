"""Named jobs: each a function of ``(spark, base_dir)`` returning a DataFrame.

``base_dir`` is a folder holding the tables as ``<name>.parquet``.
"""
