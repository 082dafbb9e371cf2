"""Predefined queries over a directory of input tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads full tables and uses the
default settings. The Spark config ``spark.renewcast.asOf`` sets the reporting date. Queries that
write data use a scratch directory that lasts until the application ends. To keep outputs or
override settings, call the underlying job or plan directly.
"""
