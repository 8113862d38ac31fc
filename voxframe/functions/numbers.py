"""Rounding that agrees with Python's ``round(x, n)`` on doubles.

Python rounds the exact binary value of a double half to even.  Spark's
``bround`` rounds the shortest decimal text of the double instead, so the two
disagree whenever that text ends in 5 but the binary value lies just above or
below it (``0.545`` is stored as 0.54500000000000004).  ``round_half_even``
recovers the exact product ``x * 10**n`` as a sum of two doubles (Dekker's
error-free product, built from plain double arithmetic so it stays inside
generated code) and rounds that sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp splitting constant for doubles


def _split(v: Column) -> tuple[Column, Column]:
    c = v * F.lit(_SPLIT)
    hi = c - (c - v)
    return hi, v - hi


def round_half_even(col: str | Column, digits: int) -> Column:
    """``round(x, digits)`` with Python's semantics for finite doubles; NULL stays NULL."""
    x = F.col(col) if isinstance(col, str) else col
    x = x.cast("double")
    a = F.abs(x)
    p = F.lit(float(10 ** digits))
    y = a * p
    ah, al = _split(a)
    ph, pl = _split(p)
    err = ((ah * ph - y) + ah * pl + al * ph) + al * pl
    f = F.floor(y).cast("double")
    frac = y - f
    up = (
        F.when(frac > 0.5, F.lit(True))
        .when(frac < 0.5, F.lit(False))
        .when(err > 0, F.lit(True))
        .when(err < 0, F.lit(False))
        .otherwise(F.pmod(f, F.lit(2.0)) == 1.0)
    )
    k = f + F.when(up, F.lit(1.0)).otherwise(F.lit(0.0))
    out = F.signum(x) * (k / p)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(y > 1e15, x).otherwise(out + F.lit(0.0))
