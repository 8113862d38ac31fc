"""Deterministic pseudo-random keys used for seeded sampling and ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_md5(seed: int, key: str | Column) -> Column:
    """Lower-case hex md5 of ``"<seed>:<key>"`` (reproducible in any SQL engine)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), key.cast("string")))


def seeded_bucket(seed: int, key: str | Column, modulo: int = 100) -> Column:
    """Integer value of the first 8 hex digits of ``seeded_md5``, modulo ``modulo``."""
    first8 = F.substring(seeded_md5(seed, key), 1, 8)
    return F.pmod(F.conv(first8, 16, 10).cast("long"), F.lit(modulo))
