"""tessera: composable PySpark operators for loading, cleaning, aggregating,
modelling and streaming tables.

Every operator is a plain function over DataFrames (or a Column helper), so it
composes with ``df.transform`` and runs unchanged on a laptop session or a
large cluster.  Query jobs in :mod:`tessera.plans` wire the operators to named
tables and return result DataFrames.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "storage"]
