"""Carrier status callbacks in a common vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.phones import normalize_address
from voxframe.operators.events import CALLBACKS, distinct_entries

# What each carrier calls a common status.  Statuses not listed keep their name,
# in small letters and with hyphens.
CARRIER_STATUSES = {
    "plivo": {
        "in-progress": "answered", "ring": "ringing", "hangup": "completed", "stopstream": "completed",
        "cancel": "canceled", "cancelled": "canceled", "timeout": "no-answer",
    },
    "vonage": {"started": "initiated", "complete": "completed", "timeout": "no-answer", "rejected": "busy"},
    "cloudonix": {"answer": "completed", "cancel": "canceled", "congestion": "failed", "noanswer": "no-answer"},
    "telnyx": {
        "call.initiated": "initiated", "call.answered": "in-progress", "call.hangup": "completed",
        "timeout": "no-answer", "call-rejected": "failed", "unallocated-number": "failed",
    },
    "ari": {"up": "answered", "down": "completed", "ring": "ringing", "unavailable": "failed"},
}


def normalize_status_callbacks(run_logs: DataFrame) -> DataFrame:
    """Status callbacks -> call id, common status, numbers, direction and duration."""
    cb = distinct_entries(run_logs, CALLBACKS).withColumn("p", J.parse("payload"))
    raw = J.get("p", "$.status")
    names = F.create_map(*[F.lit(x) for carrier, own in CARRIER_STATUSES.items() for theirs, ours in own.items() for x in (f"{carrier} {theirs}", ours)])
    plain = F.translate(F.lower(F.trim(raw)), "_", "-")
    status = F.coalesce(F.element_at(names, F.concat_ws(" ", F.lower(J.get("p", "$.provider")), plain)), plain)
    frm, _ = normalize_address(J.get("p", "$.from"))
    to, _ = normalize_address(J.get("p", "$.to"))
    return cb.select(
        "run_id", "seq",
        J.get("p", "$.provider").alias("provider"),
        J.get("p", "$.call_id").alias("call_id"),
        raw.alias("raw_status"),
        status.alias("status"),
        frm.alias("from_number"),
        to.alias("to_number"),
        J.get("p", "$.direction").alias("direction"),
        J.get("p", "$.duration", "double").alias("duration_seconds"),
        J.get("p", "$.sip_code", "int").alias("sip_code"),
    )
