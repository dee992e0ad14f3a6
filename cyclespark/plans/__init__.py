"""Predefined queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame.

Snapshots are read-only. Queries that represent a write job run it against a working copy in a
scratch directory, so they serve as a dry run of that job on real data.

Each ``<area>.py`` module has a companion ``<area>_sql.py`` with equivalent DuckDB SQL, wherever
the query can be expressed in SQL. The tests compare the results of the two.
"""
