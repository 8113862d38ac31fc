"""Live circuit breaker over a stream of call outcomes.

A Spark aggregation first counts each campaign's calls and failures by instant,
and passes an instant on once the watermark has settled it.  So the breaker sees
every instant once and in order, however busy a campaign is.  Its own state per
campaign is the counts inside the trailing window, the latest failures, and
whether the campaign is paused.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from voxframe.streaming.state import keep_state_on_disk

FAILURES = ("failed", "error")
RESUMED = "resumed"
RECENT = 20
OUTPUT = ("campaign_id long, tripped_at timestamp, calls long, failures long, failure_rate double, last_failures array<long>")


class Breaker(StatefulProcessor):
    """Emits one row each time a campaign's failure rate trips its breaker."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.window = handle.getListState("window", "at long, calls long, failures long")
        self.recent = handle.getListState("recent", "run_id long")
        self.paused = handle.getValueState("paused", "paused boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        instants = pd.concat(list(rows)).sort_values("at")
        window, recent = [tuple(r) for r in self.window.get()], [r[0] for r in self.recent.get()]
        paused, trips = self.paused.exists(), []
        for r in instants.itertuples():
            if r.resumed:
                window, recent, paused = [], [], False
            if paused or not r.calls:
                continue
            window = [w for w in window if w[0] > r.at - r.window_s * 1_000_000] + [(r.at, r.calls, r.failures)]
            recent = [*r.failed, *recent][:RECENT]
            calls, failures = sum(w[1] for w in window), sum(w[2] for w in window)
            if calls >= r.min_calls and failures / calls >= r.threshold:
                trips.append((key[0], pd.Timestamp(r.at, unit="us"), calls, failures, failures / calls, recent))
                window, recent, paused = [], [], True
        for state, values in ((self.window, window), (self.recent, [(i,) for i in recent])):
            state.put([tuple(int(x) for x in v) for v in values]) if values else state.clear()
        self.paused.update((True,)) if paused else self.paused.clear()
        if trips:
            yield pd.DataFrame(trips, columns=["campaign_id", "tripped_at", "calls", "failures", "failure_rate", "last_failures"])

    def close(self) -> None:
        pass


def monitor_failures(outcomes: DataFrame, settings: DataFrame, delay: str = "10 minutes") -> DataFrame:
    """One pause record for each trip of a campaign's breaker.

    ``outcomes`` is a stream of ``campaign_id, run_id, outcome_at, status``.  A trip pauses
    the campaign, and its outcomes are ignored until a row with status ``resumed``; that
    clears its window and failures before any outcome of the same instant.  Rows with a null
    status only advance event time, which settles the last outcomes of a quiet stream.
    ``settings`` holds each campaign's ``threshold``, ``window_s`` and ``min_calls``.
    Outcomes later than ``delay`` are dropped.  A restart goes on from the checkpoint.
    """
    keep_state_on_disk(outcomes.sparkSession)
    failed = F.col("status").isin(*FAILURES)
    counts = outcomes.withWatermark("outcome_at", delay).groupBy("campaign_id", "outcome_at").agg(
        F.count_if(F.col("status") != RESUMED).alias("calls"), F.count_if(failed).alias("failures"),
        F.slice(F.sort_array(F.collect_list(F.when(failed, F.col("run_id"))), asc=False), 1, RECENT).alias("failed"),
        F.coalesce(F.bool_or(F.col("status") == RESUMED), F.lit(False)).alias("resumed"))
    rows = counts.join(settings, "campaign_id").select(
        "campaign_id", F.unix_micros("outcome_at").alias("at"), "calls", "failures", "failed", "resumed", "threshold", "window_s", "min_calls")
    return rows.groupBy("campaign_id").transformWithStateInPandas(Breaker(), OUTPUT, "Append", "None")
