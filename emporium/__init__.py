"""Marketplace sales analytics on Spark.

Every analysis is a function ``(spark, source, **params) -> DataFrame``.  ``source`` is either a
folder holding the nine marketplace tables as Parquet (``<folder>/<table>.parquet``) or a
:class:`emporium.sources.tables.Tables` bundle.  The functions only build lazy plans; Spark's
optimizer pushes filters and column pruning into the scans and chooses the join strategies.
"""

from emporium.sources.tables import TABLE_NAMES, Tables, tables

__all__ = ["TABLE_NAMES", "Tables", "tables"]
