"""Where jobs keep their own files, and how tables are located.

Jobs that write (sinks, saved models, stream checkpoints) place their output
in a fresh folder below the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is missing and the session
runs in local mode does a job pick a local temporary folder, and it records
it as the session's checkpoint folder so later jobs share it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _session_root(spark: SparkSession) -> str:
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a per-application folder; share its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder "
            "for its checkpoints and outputs"
        )
    root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name``.

    The folder is not created here; Spark creates it on first write.
    """
    return f"{_session_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]
