"""Bounded pseudorandom samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def about(df: DataFrame, key: Column, wanted: int, rows: int) -> DataFrame:
    """About ``wanted`` of the ``rows`` rows of ``df``: those whose key has a small enough hash.

    Each partition decides for itself, so nothing is sorted or gathered, and reruns agree.
    """
    if rows <= wanted:
        return df
    return df.where(F.shiftrightunsigned(F.xxhash64(key), 1) < int(2**63 * (wanted / rows)))
