"""Per-call usage counters from a stream of usage deltas.

A delta row carries ``run_id, ts, service, processor, model`` and counter
increments; a row with ``service`` null marks the end of the call.  This is the
batch job; ``voxframe.streaming.usage`` has the live one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = ("prompt_tokens", "completion_tokens", "total_tokens", "cache_read_input_tokens",
            "cache_creation_input_tokens", "characters", "seconds")


def aggregate_usage(deltas: DataFrame) -> DataFrame:
    """Sum of usage deltas per run, service and key (nulls count as 0)."""
    d = deltas.where(F.col("service").isNotNull())
    return d.groupBy("run_id", "service", "processor", "model").agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in COUNTERS]
    )
