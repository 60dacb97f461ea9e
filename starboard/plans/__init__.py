"""Jobs: read staged tables from a folder, run operators, store or return results.

Every job takes ``(spark, data_dir, ...)``; ``data_dir`` holds the staged
tables as ``<name>.parquet``.  Jobs that store tables write below the
session's working folder (see ``starboard.session``).
"""
