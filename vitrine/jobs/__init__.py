"""Runnable jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name (api_captures,
html_captures, product_store, ...). Jobs that must leave files behind (clean
tables, quarantines, snapshots) write them under the session's shared folder.
"""
