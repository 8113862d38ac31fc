"""A bounded sample of rows, the same rows whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(rows: DataFrame, column: str, most: int, seed: int = 0) -> DataFrame:
    """About ``most`` rows (all, if there are fewer), chosen by a hash of ``column``."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(1 << 30)) < int(share * (1 << 30)))
