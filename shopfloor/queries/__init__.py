"""Predefined queries: functions of ``(spark, data_dir)`` that run on a directory of plant tables.

Each query passes the tables to an operator or job with its default settings. Queries that write output use a
new path in the shared workspace and return the data read back from it.

Each query has an equivalent single-node reference query in DuckDB SQL. The reference defines the expected
result without regard to scalability, and the tests compare the Spark output against it.
"""
