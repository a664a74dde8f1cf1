"""Record-level maintenance: exact copies, repeated keys, and merging extracts.

All three are aggregations or joins on the record key. A key held by a third of
the rows is absorbed by partial aggregation (copies collapse inside each task
before the shuffle), and the merge's anti-join is eligible for adaptive
execution's skew-join splitting.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_exact_copies(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns; NULL equals NULL."""
    return df.distinct()


def repeated_keys(
    df: DataFrame,
    key: Column,
    key_name: str,
    *,
    n_rows: str = "n_rows",
    n_versions: str = "n_versions",
) -> DataFrame:
    """Keys that occur on more than one row, with the number of distinct rows.

    First the keys alone are counted (a shuffle of one column) to find the
    repeated ones; only rows with a repeated key, usually a small share, are
    then grouped by whole row to count versions. The repeated-key set is
    semi-joined, so adaptive execution broadcasts it when its measured size is
    small and the full table is never shuffled. Copies collapse inside each
    task before any shuffle, so one key held by many rows is no hot spot.
    """
    keyed = df.select(key.alias("_key"), *[F.col(c) for c in df.columns])
    repeated = (
        keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("_rows"))
        .filter(F.col("_rows") >= 2)
    )
    candidates = keyed.join(repeated.select("_key"), "_key", "left_semi")
    versions = (
        candidates.groupBy("_key", *df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("_key")
        .agg(F.count(F.lit(1)).cast("bigint").alias("_versions"))
    )
    return repeated.join(versions, "_key").select(
        F.col("_key").alias(key_name),
        F.col("_rows").alias(n_rows),
        F.col("_versions").alias(n_versions),
    )


def replace_by_key(current: DataFrame, extract: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge an extract into a table: the extract's rows replace every current
    row with the same key; current rows with other keys are kept.

    The extract's distinct keys drive a left anti-join, so the large current
    table is scanned once and never joined row-for-row.
    """
    incoming = extract.select(*keys).distinct()
    kept = current.join(incoming, list(keys), "left_anti")
    return kept.unionByName(extract.select(*current.columns))
