"""Usage of each call, emitted once when the call ends, from a stream of usage deltas."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from voxframe.operators.usage_stream import COUNTERS
from voxframe.streaming.state import keep_state_on_disk

KEYS = ("service", "processor", "model")
# Calls share a state by a hash of their id, so that the cost of a state is paid once for many calls.
# A stream must keep this number for as long as its checkpoint is used.
CALL_GROUPS = 1024


def _packed(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _added_up(rows: pa.Table) -> pa.Table:
    """One row per call and key, and one per call for its end markers."""
    how = {c: "sum" for c in COUNTERS} | {"ms": "max", "emitted": "max"}
    sums = rows.group_by(["call", "ended", *KEYS], use_threads=False).aggregate(list(how.items()))
    return pa.table({c: sums[f"{c}_{how[c]}" if c in how else c] for c in rows.column_names})


def _call_usage(gap_ms: int, types: dict[str, str]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Adds up the deltas of a group's calls until a call's end marker comes, or none came for ``gap_ms``."""

    def add(key: tuple, deltas: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        schema = pa.schema([("call", pa.string()), *((k, pa.string()) for k in KEYS), ("ended", pa.bool_()), ("emitted", pa.bool_()), ("ms", pa.int64()),
                            *((c, pa.float64() if t == "double" else pa.int64()) for c, t in types.items())])
        now = state.getCurrentWatermarkMs()
        parts = [pa.ipc.open_stream(state.get[0]).read_all()] if state.exists else []
        parts += [_added_up(pa.Table.from_pandas(d, schema, preserve_index=False)) for d in deltas if len(d)]
        rows = _added_up(pa.concat_tables(parts))
        call = pd.factorize(rows["call"].to_pandas(), use_na_sentinel=False)[0]

        def most(column: str) -> np.ndarray:  # of each row's call
            values = rows[column].to_numpy()
            found = np.zeros(len(values), values.dtype)
            np.maximum.at(found, call, values)
            return found[call]

        last, over, emitted, marker = most("ms"), most("ended"), most("emitted"), rows["ended"].to_numpy()
        live = last + gap_ms > now
        # Of an emitted call only the marker stays, so that stragglers are known.
        keep = live & (~over | marker)
        if keep.any():
            held = rows.set_column(rows.column_names.index("ms"), "ms", pa.array(last))
            held = held.set_column(rows.column_names.index("emitted"), "emitted", pa.array(over))
            state.update((_packed(held.filter(pa.array(keep))),))
            state.setTimeoutTimestamp(int(last[keep].min()) + gap_ms)
        elif state.exists:
            state.remove()
        due = ~emitted & ~marker & (over | ~live)  # a call that is neither over nor live has lost its marker
        if due.any():
            yield rows.append_column("ended_ms", pa.array(last)).filter(pa.array(due)).select(["call", *KEYS, *COUNTERS, "ended_ms"]).to_pandas()

    return add


def live_call_usage(deltas: DataFrame, gap_s: int = 1800, delay: str = "10 minutes") -> DataFrame:
    """Each call's counters by service, processor and model, once, as soon as its end marker arrives.

    ``deltas`` is a stream of ``run_id``, ``ts``, the three names and the counters'
    increments (null: 0); a null ``service`` marks the call's end.  A call without a
    delta for ``gap_s`` seconds of event time has ended too.  Deltas that arrive after
    their call was emitted are dropped.  State holds one row a key of the open calls,
    and one row a call for ``gap_s`` after its end.
    """
    keep_state_on_disk(deltas.sparkSession)
    types = {c: "double" if deltas.schema[c].dataType.simpleString() in ("double", "float") else "bigint" for c in COUNTERS}
    rows = deltas.withWatermark("ts", delay).select(
        F.pmod(F.xxhash64("run_id"), F.lit(CALL_GROUPS)).alias("calls"), "ts", F.col("run_id").cast("string").alias("call"),
        F.coalesce(F.unix_millis("ts"), F.lit(0)).alias("ms"), F.col("service").isNull().alias("ended"), F.lit(False).alias("emitted"),
        *[F.when(F.col("service").isNull(), "").otherwise(F.coalesce(k, F.lit(""))).alias(k) for k in KEYS],
        *[F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)).alias(c) for c, t in types.items()])
    output = ", ".join(["call string", *(f"{k} string" for k in KEYS), *(f"{c} {t}" for c, t in types.items()), "ended_ms bigint"])
    usage = rows.groupBy("calls").applyInPandasWithState(
        _call_usage(gap_s * 1000, types), output, "held binary", "append", GroupStateTimeout.EventTimeTimeout)
    return usage.select(F.col("call").cast(deltas.schema["run_id"].dataType).alias("run_id"), *[F.nullif(F.col(k), F.lit("")).alias(k) for k in KEYS],
                        *COUNTERS, F.timestamp_millis("ended_ms").alias("ended_at"))
