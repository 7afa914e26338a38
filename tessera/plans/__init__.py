"""Query jobs: each public function takes ``(spark, base_dir)`` where
``base_dir`` holds the input tables as ``<name>.parquet``, and returns the
result DataFrame.  Equivalent SQL constants (``*_SQL``) state the same result
in DuckDB over views named after the tables; tests compare the two."""
