"""Random and keyed sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample without replacement; each row is kept independently."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def key_unit_interval(key: str | Column, seed: int) -> Column:
    """A uniform number in [0, 1) from the MD5 of ``'<seed>:<key>'``.

    The first 8 hex digits are read as an unsigned 32-bit integer and divided
    by 2^32.  It depends only on the key, never on partitioning.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def keyed_side(key: str | Column, train_weight: float = 0.7, seed: int = 42) -> Column:
    """'train' when the key's hash position falls below ``train_weight``."""
    return F.when(key_unit_interval(key, seed) < train_weight, F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(
    df: DataFrame,
    weights: tuple[float, float] = (0.7, 0.3),
    seed: int = 42,
    key: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive split.

    With ``key`` the side comes from a hash of the key, so rows sharing a key
    stay together and the split does not depend on partitioning.  Without it,
    Spark's seeded ``randomSplit`` is used.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    share = weights[0] / float(sum(weights))
    pos = key_unit_interval(key, seed)
    return df.where(pos < share), df.where(pos >= share)
