"""Latest row per key, the Spark form of ``DISTINCT ON (...) ORDER BY ... DESC``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row with the greatest ``order`` tuple.

    Written as an aggregate (``max_by`` over a struct) rather than a ranking window, so
    Spark combines map-side before the shuffle: a key holding a third of the rows is
    reduced in every task and never gathered into one.  ``order`` must make the choice
    unique (add a unique id as the last element).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    picked = df.groupBy(*keys).agg(F.max_by(payload, rank).alias("_latest"))
    return picked.select(*keys, *[F.col("_latest")[c].alias(c) for c in columns])
