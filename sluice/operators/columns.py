"""Column naming steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position from ``names`` in one projection.

    Surplus names are ignored and surplus columns keep their names, so a file
    with more or fewer fields than expected still loads.
    """
    mapping = {old: new for old, new in zip(df.columns, names)}
    return df.withColumnsRenamed(mapping)


def widen_map(df: DataFrame, map_col: str, keys: Sequence[str] | None = None, prefix: str = "") -> DataFrame:
    """Turn a map column into one column per key (NULL where a row lacks the key).

    ``keys`` may be given; otherwise the distinct keys present are found first
    (one small aggregation whose result is the set of key names, not rows).
    """
    from pyspark.sql import functions as F
    if keys is None:
        found = df.select(F.explode(F.map_keys(map_col)).alias("k")).distinct().collect()
        keys = sorted(r.k for r in found if r.k is not None)
    others = [c for c in df.columns if c != map_col]
    return df.select(*others, *[F.try_element_at(F.col(map_col), F.lit(k)).alias(f"{prefix}{k}") for k in keys])
