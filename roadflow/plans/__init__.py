"""Whole jobs over named tables.

Every public job here is a function ``(spark, tables_dir, **params)`` that
reads the tables it needs from ``tables_dir`` (one ``<name>.parquet`` per
table) and returns a DataFrame. Jobs that publish tables write them under the
session's warehouse directory and read back what they wrote.
"""
