"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as Parquet, one folder per
table name (``price_bars.parquet``, ``forecasts.parquet`` and so on). Jobs
read those tables, clean them with the library's operators and return the
result without collecting it.
"""
