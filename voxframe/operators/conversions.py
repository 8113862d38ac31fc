"""Typed values, contact enrichment, trigger reconciliation and campaign-event parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.text import strip

TRUE_WORDS = ("true", "1", "yes", "y", "on")
FALSE_WORDS = ("false", "0", "no", "n", "off")


def coerce_variables(df: DataFrame, key_cols: list[str], values_col: str, spec: dict[str, tuple[str, bool]]) -> DataFrame:
    """Type each named value of the ``map<string,string>`` column per ``spec`` {name: (type, required)}.

    Types are ``string``, ``number`` (integers stay exact, other numbers are
    doubles) and ``boolean`` (true/1/yes/y/on, false/0/no/n/off).  One row per
    key and spec entry with the typed value, or an error: an empty required
    value, or text that is not of the type.
    """
    entries = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type"), F.lit(r).alias("required"))
                        for n, (t, r) in spec.items()])
    rows = df.select(*key_cols, F.col(values_col).alias("_vals"), F.explode(entries).alias("s"))
    raw = F.element_at("_vals", F.col("s.name"))
    text = strip(raw)
    low = F.lower(text)
    is_int = text.rlike(r"^[-+]?\d+$")
    number = F.when(F.col("s.type") == "number", F.when(text != "", text.try_cast("double")))
    boolean = F.when(F.col("s.type") == "boolean", F.when(low.isin(*TRUE_WORDS), True).when(low.isin(*FALSE_WORDS), False))
    empty = raw.isNull() | (text == "")
    error = (
        F.when(F.col("s.required") & empty, F.lit("required value is empty"))
        .when(~empty & (F.col("s.type") == "number") & number.isNull(), F.concat(F.lit("not a number: "), raw))
        .when(~empty & (F.col("s.type") == "boolean") & boolean.isNull(), F.concat(F.lit("not a boolean: "), raw))
    )
    return rows.select(
        *key_cols, F.col("s.name").alias("name"), F.col("s.type").alias("type"),
        F.when(F.col("s.type") == "string", raw).alias("string_value"),
        number.alias("number_value"),
        F.when((F.col("s.type") == "number") & is_int, text.try_cast("long")).alias("integer_value"),
        boolean.alias("boolean_value"), error.alias("error"),
    )


def enrich_contacts(contacts: DataFrame, lookups: DataFrame) -> DataFrame:
    """Merge externally fetched variables into each contact's context.

    ``contacts``: queued_run_id, workflow_id, phone_number, context
    (map).  ``lookups``: workflow_id, phone_number, response (JSON text);
    variables come from ``call_inbound.dynamic_variables`` when present, else
    the top level.  Fetched values overwrite existing keys; a miss adds nothing.
    """
    r = J.parse("response")
    fetched = F.coalesce(J.string_map(r, "$.call_inbound.dynamic_variables"), J.string_map(r, "$"))
    lk = lookups.select("workflow_id", "phone_number", fetched.alias("fetched"))
    j = contacts.join(lk, ["workflow_id", "phone_number"], "left")
    empty = F.create_map().cast("map<string,string>")
    merged = F.map_zip_with(F.coalesce("context", empty), F.coalesce("fetched", empty), lambda k, a, b: F.coalesce(b, a))
    return j.select("queued_run_id", "workflow_id", "phone_number", merged.alias("context"),
                    F.coalesce(F.size("fetched"), F.lit(0)).alias("fetched_keys"))


def reconcile_triggers(wanted: DataFrame, existing: DataFrame, workflows: DataFrame | None = None) -> DataFrame:
    """Actions per workflow and trigger path: add, archive, reactivate, or conflict.

    ``wanted``: workflow_id, trigger_path.  ``existing``: workflow_id,
    trigger_path, state (active or archived).  ``workflows`` (workflow_id)
    names the workflows being reconciled (default: those in ``wanted``); only
    their triggers are archived.  A path to add that another workflow holds
    active is a conflict instead.
    """
    w = wanted.select("workflow_id", "trigger_path").distinct()
    scope = (workflows if workflows is not None else w).select("workflow_id").distinct()
    e_all = existing.select("workflow_id", "trigger_path", "state").distinct()
    e = e_all.join(scope, "workflow_id", "left_semi")
    mine = ["workflow_id", "trigger_path"]
    add = w.join(e, mine, "left_anti")
    owned_elsewhere = e_all.where(F.col("state") == "active").select(F.col("workflow_id").alias("owner"), "trigger_path")
    add = add.join(owned_elsewhere, "trigger_path", "left")
    adds = add.where(F.col("owner").isNull() | (F.col("owner") == F.col("workflow_id"))).select(*mine, F.lit("add").alias("action"), F.lit(None).cast("long").alias("owner"))
    conflicts = add.where(F.col("owner").isNotNull() & (F.col("owner") != F.col("workflow_id"))).select(
        *mine, F.lit("conflict").alias("action"), "owner")
    archive = e.where(F.col("state") == "active").join(w, mine, "left_anti").select(*mine, F.lit("archive").alias("action"), F.lit(None).cast("long").alias("owner"))
    reactivate = e.where(F.col("state") == "archived").join(w, mine, "left_semi").select(*mine, F.lit("reactivate").alias("action"), F.lit(None).cast("long").alias("owner"))
    return adds.unionByName(conflicts).unionByName(archive).unionByName(reactivate).distinct()


# The orchestrator's message types and the fields each one carries.
CAMPAIGN_EVENT_FIELDS = {
    "batch_completed": ("processed_count", "failed_count", "batch_size"),
    "batch_failed": ("error",),
    "sync_started": ("source_type",),
    "sync_completed": ("total_rows",),
    "sync_failed": ("error",),
    "campaign_started": (),
    "campaign_paused": ("reason",),
    "campaign_resumed": (),
    "campaign_completed": ("total_processed",),
    "campaign_failed": ("error",),
    "retry_needed": ("queued_run_id", "reason"),
    "retry_scheduled": ("queued_run_id", "reason", "scheduled_for"),
    "retry_failed": ("queued_run_id", "reason", "error"),
    "circuit_breaker_tripped": ("failure_rate", "failure_count", "window_seconds"),
}
_ALL_FIELDS = sorted({f for fs in CAMPAIGN_EVENT_FIELDS.values() for f in fs})


def parse_campaign_events(messages: DataFrame, message_col: str = "message") -> tuple[DataFrame, DataFrame]:
    """(typed events, set-aside messages) from raw orchestrator messages (batch or stream)."""
    m = messages.withColumn("_v", J.parse(message_col))
    etype = J.get("_v", "$.type")
    cid = J.get("_v", "$.campaign_id", "long")
    reason = (
        F.when(F.col("_v").isNull(), "unparsable")
        .when(~F.coalesce(etype.isin(*CAMPAIGN_EVENT_FIELDS), F.lit(False)), "unknown_type")
        .when(cid.isNull() | (cid == 0), "no_campaign")
    )
    m = m.withColumn("_reason", reason)
    good = m.where(F.col("_reason").isNull()).select(
        "*", etype.alias("type"), cid.alias("campaign_id"),
        F.coalesce(F.try_to_timestamp(J.get("_v", "$.timestamp")), F.lit(None).cast("timestamp")).alias("event_time"),
        *[J.get("_v", f"$.{f}").alias(f) for f in _ALL_FIELDS],
    ).drop("_v", "_reason")
    bad = m.where(F.col("_reason").isNotNull()).select(*messages.columns, F.col("_reason").alias("reason"))
    return good, bad
