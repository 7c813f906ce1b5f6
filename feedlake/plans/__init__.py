"""Whole jobs over a folder of tables.

Each public job takes ``(spark, folder)``, reads the tables it needs from ``folder``
(``<folder>/<table>.parquet``), and returns a DataFrame. Jobs that publish tables or
files write them under a fresh run folder inside the session's shared folder and
return what they read back.
"""
