"""Intermediate results written to the cluster's shared folder.

A written table cuts lineage and is read by several later steps, so lost
executors never force the work before it to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.storage import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
