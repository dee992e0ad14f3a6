"""Multi-economy business-cycle analytics on Apache Spark.

``sources`` handles I/O, ``functions`` provides column expressions, ``operators`` and ``modelling``
provide DataFrame transformations, ``jobs`` and ``streaming`` keep tables up to date, and ``plans``
exposes all of these as queries over a directory of Parquet tables.
"""

__version__ = "0.1.0"
