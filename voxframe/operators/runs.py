"""Run-level jobs: the typed run table, report fields, listings and search.

All functions take DataFrames of the platform tables (as read by
``voxframe.sources``) and return DataFrames.  Dimension tables (workflows,
organizations, definitions) are joined without hints: Spark broadcasts them
when their measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a shuffle join otherwise, so a growing dimension never blows up
executor memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.hashing import seeded_bucket
from voxframe.functions.numbers import round_half_even


def with_organization(runs: DataFrame, workflows: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``organization_id`` from the run's workflow (``how='inner'`` drops orphans)."""
    owners = workflows.select(F.col("id").alias("workflow_id"), "organization_id")
    return runs.join(owners, "workflow_id", how)


def parsed_runs(runs: DataFrame) -> DataFrame:
    """Runs with their JSON columns parsed once into VARIANT columns ``u c i g a``."""
    return runs.select(
        "*",
        J.parse("usage_info").alias("u"),
        J.parse("cost_info").alias("c"),
        J.parse("initial_context").alias("i"),
        J.parse("gathered_context").alias("g"),
        J.parse("annotations").alias("a"),
    )


def duration_seconds(p: DataFrame | None = None):
    """cost_info duration (number or numeric text), else usage_info duration."""
    return F.coalesce(
        J.numeric_text_field("c", "$.call_duration_seconds"),
        J.number_field("u", "$.call_duration_seconds"),
    )


def typed_runs(runs: DataFrame, workflows: DataFrame) -> DataFrame:
    """The typed run table: organization attached and report JSON fields promoted."""
    p = parsed_runs(with_organization(runs, workflows))
    return p.select(
        "id",
        "organization_id",
        "workflow_id",
        "campaign_id",
        "created_at",
        F.to_date("created_at").alias("run_date"),
        "mode",
        "call_type",
        "state",
        "is_completed",
        J.get("g", "$.call_disposition").alias("disposition"),
        J.get("g", "$.mapped_call_disposition").alias("mapped_disposition"),
        duration_seconds().alias("duration_seconds"),
        J.number_field("c", "$.total_cost_usd").alias("total_cost_usd"),
        J.number_field("c", "$.credits").alias("credits"),
        J.get("g", "$.call_id").alias("call_id"),
        F.when(
            F.col("g").isNotNull(),
            F.coalesce(J.get("g", "$.call_tags", "array<string>"), F.array().cast("array<string>")),
        ).alias("call_tags"),
    )


def unparsable_runs(runs: DataFrame) -> DataFrame:
    """Rows with a JSON column that is present but does not parse (the set-aside table)."""
    cols = ["usage_info", "cost_info", "initial_context", "gathered_context", "annotations"]
    bad = F.array_compact(
        F.array(*[F.when(F.col(c).isNotNull() & J.parse(c).isNull(), F.lit(c)) for c in cols])
    )
    return runs.withColumn("bad_columns", bad).where(F.size("bad_columns") > 0)


def _strip_quotes(col):
    return F.translate(col, "'\"", "")


def report_fields(runs: DataFrame) -> DataFrame:
    """Disposition, phone and duration text as reports show them."""
    p = parsed_runs(runs)
    mapped = F.when(J.node("g", "$.mapped_call_disposition").isNull(), F.lit("UNKNOWN")).when(
        J.is_json_null("g", "$.mapped_call_disposition"), F.lit("null")
    ).otherwise(J.get("g", "$.mapped_call_disposition"))
    phone = F.coalesce(
        J.get("g", "$.customer_phone_number"), J.get("i", "$.phone_number"), F.lit("")
    )
    duration = F.coalesce(J.get("c", "$.call_duration_seconds"), F.lit("0"))
    return p.select(
        F.col("id").alias("run_id"),
        _strip_quotes(mapped).alias("disposition"),
        _strip_quotes(phone).alias("phone"),
        _strip_quotes(duration).alias("duration"),
    )


def map_dispositions(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Raw disposition (else end reason) translated through the organization's mapping."""
    p = parsed_runs(with_organization(runs, workflows))
    raw_disp = J.string_field("g", "$.call_disposition")
    raw_end = J.string_field("g", "$.end_reason")
    raw = F.when(raw_disp != "", raw_disp).when(raw_end != "", raw_end)
    mapping = organizations.select(
        F.col("id").alias("organization_id"),
        J.string_map(J.parse("disposition_mapping")).alias("mapping"),
    )
    joined = p.select("id", "organization_id", raw.alias("raw")).join(mapping, "organization_id", "left")
    hit = F.map_contains_key(F.col("mapping"), F.col("raw"))
    return joined.select(
        F.col("id").alias("run_id"),
        "organization_id",
        "raw",
        F.when(F.coalesce(hit, F.lit(False)), F.element_at("mapping", F.col("raw")))
        .otherwise(F.col("raw"))
        .alias("mapped"),
    )


def run_listing(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Cross-tenant listing: inner match to the workflow, left match to its organization."""
    wf = workflows.select(
        F.col("id").alias("workflow_id"),
        F.col("name").alias("workflow_name"),
        "user_id",
        "organization_id",
    )
    orgs = organizations.select(F.col("id").alias("organization_id"), F.col("name").alias("organization_name"))
    return (
        runs.select(F.col("id").alias("run_id"), "created_at", "workflow_id")
        .join(wf, "workflow_id", "inner")
        .join(orgs, "organization_id", "left")
        .select("run_id", "created_at", "workflow_id", "workflow_name", "user_id", "organization_id", "organization_name")
    )


def search_runs(
    runs: DataFrame,
    run_id: int | None = None,
    workflow_id: int | None = None,
    campaign_id: int | None = None,
    start=None,
    end=None,
    dispositions: Sequence[str] | None = None,
    status: str | None = None,
    tags: Sequence[str] | None = None,
    number: str | None = None,
    min_duration: float | None = None,
    max_duration: float | None = None,
    min_cost: float | None = None,
    max_cost: float | None = None,
    sort_by: str = "created_at",
    descending: bool = True,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """AND of the given filters, sorted and paged, with the match count before paging.

    Empty or absent parameters are ignored.  Ordering ends with ``id`` so pages
    are stable; the page is taken with ``orderBy().offset().limit()``, which
    Spark runs as a per-partition top-k followed by one small merge.
    """
    p = parsed_runs(runs)
    dur = J.numeric_text_field("c", "$.call_duration_seconds")
    cost = J.numeric_text_field("c", "$.total_cost_usd")
    conds = []
    if run_id is not None:
        conds.append(F.col("id") == run_id)
    if workflow_id is not None:
        conds.append(F.col("workflow_id") == workflow_id)
    if campaign_id is not None:
        conds.append(F.col("campaign_id") == campaign_id)
    if start is not None:
        conds.append(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        conds.append(F.col("created_at") <= F.lit(end).cast("timestamp"))
    if dispositions:
        conds.append(J.get("g", "$.mapped_call_disposition").isin(*dispositions))
    if status == "completed":
        conds.append(F.col("is_completed") == F.lit(True))
    elif status == "in_progress":
        conds.append(F.col("is_completed") == F.lit(False))
    if tags:
        have = J.get("g", "$.call_tags", "array<string>")
        conds.append(F.coalesce(F.forall(F.array(*[F.lit(t) for t in tags]), lambda t: F.array_contains(have, t)), F.lit(False)))
    if number is not None and number.strip():
        text = number.strip()
        conds.append(
            F.coalesce(J.get("i", "$.caller_number").contains(text), F.lit(False))
            | F.coalesce(J.get("i", "$.called_number").contains(text), F.lit(False))
        )
    for value, col, op in (
        (min_duration, dur, "ge"), (max_duration, dur, "le"), (min_cost, cost, "ge"), (max_cost, cost, "le"),
    ):
        if value is not None:
            conds.append(F.coalesce(col >= value if op == "ge" else col <= value, F.lit(False)))
    matched = p.where(_and(conds) if conds else F.lit(True)).select(
        "id", "created_at", dur.alias("duration_seconds")
    )
    key = "created_at" if sort_by == "created_at" else "duration_seconds"
    if descending:
        order = [F.col(key).desc_nulls_last(), F.col("id").desc()]
    else:
        order = [F.col(key).asc_nulls_last(), F.col("id").asc()]
    page = matched.orderBy(*order).offset(offset).limit(limit)
    positioned = page.withColumn(
        "position", F.row_number().over(Window.orderBy(*order)) + F.lit(offset)
    ).withColumn("position", F.col("position").cast("long"))
    total = matched.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    return (
        positioned.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .select("id", "created_at", "duration_seconds", "position", "total")
    )


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def latest_run_per_call(runs: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Newest run per carrier call id and newest campaign per organization (long form)."""
    calls = (
        parsed_runs(runs)
        .select("id", "created_at", J.get("g", "$.call_id").alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max_by("id", F.struct("created_at", "id")).alias("id"))
        .select(F.lit("call").alias("kind"), "key", "id")
    )
    newest_campaign = (
        campaigns.where(F.col("organization_id").isNotNull())
        .groupBy("organization_id")
        .agg(F.max_by("id", F.struct("created_at", "id")).alias("id"))
        .select(F.lit("campaign").alias("kind"), F.col("organization_id").cast("string").alias("key"), "id")
    )
    return calls.unionByName(newest_campaign)


def disposition_catalog(runs: DataFrame) -> DataFrame:
    """Distinct non-empty disposition codes per workflow in order of first appearance."""
    code = J.string_field("g", "$.call_disposition")
    firsts = (
        parsed_runs(runs)
        .select("workflow_id", "created_at", code.alias("code"))
        .where(F.regexp_replace("code", r"^\s+|\s+$", "") != "")
        .groupBy("workflow_id", "code")
        .agg(F.min("created_at").alias("first_at"))
    )
    return firsts.groupBy("workflow_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_at", "code"))), lambda s: s["code"]).alias("codes")
    )


def qa_tags(runs: DataFrame) -> DataFrame:
    """Sorted distinct QA tags per run over all stored QA results."""
    p = parsed_runs(runs).select("id", J.get("a", "$.qa_results", "array<variant>").alias("results"))
    results = p.select("id", F.explode("results").alias("r"))
    elems = results.select("id", F.explode(F.try_variant_get("r", "$.tags", "array<variant>")).alias("t"))
    tag = F.when(F.schema_of_variant("t") == "STRING", F.try_variant_get("t", "$", "string")).when(
        J.is_string("t", "$.tag"), J.get("t", "$.tag")
    )
    return (
        elems.select("id", tag.alias("tag"))
        .where(F.col("tag").isNotNull() & (F.col("tag") != ""))
        .groupBy(F.col("id").alias("run_id"))
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )


def qa_selection(
    runs: DataFrame,
    min_seconds: float = 15,
    include_voicemail: bool = False,
    sample_rate: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Which completed runs go to quality review, with the first skip reason."""
    p = parsed_runs(runs).where(F.col("state") == "completed")
    dur = J.number_field("u", "$.call_duration_seconds")
    tags = J.get("g", "$.call_tags", "array<string>")
    reason = (
        F.when(dur < F.lit(min_seconds), F.lit("too_short"))
        .when(
            F.lit(not include_voicemail) & F.coalesce(F.array_contains(tags, "voicemail_detected"), F.lit(False)),
            F.lit("voicemail"),
        )
        .when(seeded_bucket(seed, F.col("id"), 100) >= sample_rate, F.lit("sampled_out"))
    )
    return p.select(F.col("id").alias("run_id"), reason.isNull().alias("selected"), reason.alias("skip_reason"))


def workflow_counts(workflows: DataFrame, runs: DataFrame) -> DataFrame:
    """Workflows per status (+ all), active workflows per folder, runs per workflow (zero-filled)."""
    by_status = workflows.groupBy("organization_id", "status").agg(F.count(F.lit(1)).alias("count"))
    totals = workflows.groupBy("organization_id").agg(F.count(F.lit(1)).alias("count"))
    status_rows = by_status.select(
        F.lit("status").alias("kind"), "organization_id", F.col("status").alias("value"), "count"
    ).unionByName(totals.select(F.lit("status").alias("kind"), "organization_id", F.lit("all").alias("value"), "count"))
    folders = (
        workflows.where((F.col("status") == "active") & F.col("folder_id").isNotNull())
        .groupBy("organization_id", "folder_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit("folder").alias("kind"), "organization_id", F.col("folder_id").cast("string").alias("value"), "count")
    )
    per_wf = runs.groupBy("workflow_id").agg(F.count(F.lit(1)).alias("n"))
    run_rows = workflows.join(per_wf, workflows["id"] == per_wf["workflow_id"], "left").select(
        F.lit("runs").alias("kind"),
        "organization_id",
        workflows["id"].cast("string").alias("value"),
        F.coalesce("n", F.lit(0)).cast("long").alias("count"),
    )
    return status_rows.unionByName(folders).unionByName(run_rows)


def resolve_run_definition(
    runs: DataFrame, workflows: DataFrame, definitions: DataFrame, use_draft: bool = False
) -> DataFrame:
    """Graph version per run: requested draft, else released, else current, else none."""
    per_wf = definitions.groupBy("workflow_id").agg(
        F.max(F.when(F.col("status") == "draft", F.col("id"))).alias("draft_id"),
        F.max(F.when(F.col("is_current"), F.col("id"))).alias("current_id"),
    )
    wf = workflows.select(F.col("id").alias("workflow_id"), "released_definition_id").join(per_wf, "workflow_id", "left")
    draft = F.col("draft_id") if use_draft else F.lit(None).cast("long")
    chosen = F.coalesce(draft, F.col("released_definition_id"), F.col("current_id"))
    source = (
        F.when(draft.isNotNull(), "draft")
        .when(F.col("released_definition_id").isNotNull(), "released")
        .when(F.col("current_id").isNotNull(), "current")
        .otherwise("none")
    )
    return runs.select(F.col("id").alias("run_id"), "workflow_id").join(wf, "workflow_id", "inner").select(
        "run_id", "workflow_id", chosen.alias("definition_id"), source.alias("source")
    )


def workflow_definition(workflows: DataFrame, definitions: DataFrame) -> DataFrame:
    """Per workflow, the released definition, else its highest-id current one."""
    current = definitions.where(F.col("is_current")).groupBy("workflow_id").agg(F.max("id").alias("current_id"))
    return (
        workflows.select(F.col("id").alias("workflow_id"), "released_definition_id")
        .join(current, "workflow_id", "left")
        .select("workflow_id", F.coalesce("released_definition_id", "current_id").alias("definition_id"))
    )


def version_history(definitions: DataFrame) -> DataFrame:
    """Non-legacy versions per workflow, newest first, with draft/published flags and next number."""
    by_wf = Window.partitionBy("workflow_id")
    highest = F.max("version_number").over(by_wf)  # legacy rows count here
    d = definitions.withColumn("_highest", highest).where(F.col("status").isNotNull() & F.col("version_number").isNotNull())
    newest = by_wf.orderBy(F.col("version_number").desc(), F.col("id").desc())
    ranked_status = F.row_number().over(
        Window.partitionBy("workflow_id", "status").orderBy(F.col("version_number").desc(), F.col("id").desc())
    )
    return d.select(
        F.col("id").alias("definition_id"),
        "workflow_id",
        "version_number",
        "status",
        F.row_number().over(newest).alias("position"),
        ((F.col("status") == "draft") & (ranked_status == 1)).alias("is_draft"),
        ((F.col("status") == "published") & (ranked_status == 1)).alias("is_published"),
        (F.col("_highest") + 1).cast("int").alias("next_version"),
    )


def usage_rows(runs: DataFrame) -> DataFrame:
    """Per run: credits (falling back to rounded USD × 100), whole seconds and customer number."""
    p = parsed_runs(runs)
    credits = J.number_field("c", "$.credits")
    usd = J.number_field("c", "$.total_cost_usd")
    credits = F.when(credits.isNull() | (credits == 0), round_half_even(usd * 100, 2)).otherwise(credits)
    seconds = round_half_even(J.numeric_text_field("c", "$.call_duration_seconds"), 0).cast("long")
    customer = F.when(F.col("call_type") == "inbound", J.get("i", "$.caller_number")).otherwise(
        J.get("i", "$.phone_number")
    )
    return p.select(
        "id", "workflow_id", "created_at", credits.alias("credits"), seconds.alias("seconds"),
        customer.alias("customer_number"),
    )


def usage_history(
    runs: DataFrame, workflows: DataFrame, organization_id: int, page: int = 1, limit: int = 50
) -> DataFrame:
    """Newest-first usage page of one organization with page totals and the overall row count."""
    wf = workflows.where(F.col("organization_id") == organization_id).select(F.col("id").alias("workflow_id"))
    rows = usage_rows(runs.join(wf, "workflow_id", "left_semi"))
    order = [F.col("created_at").desc(), F.col("id").desc()]
    offset = (page - 1) * limit
    paged = rows.orderBy(*order).offset(offset).limit(limit)
    paged = paged.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + offset).cast("long"))
    totals = rows.agg(F.count(F.lit(1)).alias("total_rows")).withColumn("_k", F.lit(1))
    page_tot = paged.agg(
        F.sum("credits").alias("page_credits"), F.sum("seconds").cast("long").alias("page_seconds")
    ).withColumn("_k", F.lit(1))
    return (
        paged.withColumn("_k", F.lit(1))
        .join(F.broadcast(totals), "_k")
        .join(F.broadcast(page_tot), "_k")
        .select(
            F.col("id").alias("run_id"), "created_at", "credits", "seconds", "customer_number", "position",
            "total_rows", "page_credits", "page_seconds",
        )
    )


SCALAR_UPDATE_COLUMNS = ("name", "state", "mode", "call_type", "definition_id", "campaign_id", "queued_run_id")
REPLACED_JSON_COLUMNS = ("usage_info", "cost_info", "initial_context")
MERGED_JSON_COLUMNS = ("gathered_context", "annotations")


def fold_run_updates(updates: DataFrame) -> DataFrame:
    """Current run state from a log of partial updates ``(run_id, seq, <columns>)``.

    Scalars and the usage, cost and initial-context JSON take their latest
    non-empty value; gathered context and annotations merge by top-level key
    (the latest update holding a key wins); completion never reverts.
    """
    present = [c for c in SCALAR_UPDATE_COLUMNS if c in updates.columns]
    replaced = [c for c in REPLACED_JSON_COLUMNS if c in updates.columns]
    merged = [c for c in MERGED_JSON_COLUMNS if c in updates.columns]

    def nonempty(c):
        col = F.col(c)
        if dict(updates.dtypes)[c] == "string":
            return col.isNotNull() & (col != "") & (col != "{}")
        return col.isNotNull()

    base = updates.groupBy("run_id").agg(
        *[F.max_by(c, F.when(nonempty(c), F.col("seq"))).alias(c) for c in present + replaced],
        *([F.bool_or("is_completed").alias("is_completed")] if "is_completed" in updates.columns else []),
    )
    for c in merged:
        entries = updates.select(
            "run_id", "seq", F.explode(F.try_variant_get(J.parse(c), "$", "map<string,variant>")).alias("k", "v")
        )
        latest = entries.groupBy("run_id", "k").agg(F.max_by(F.to_json("v"), "seq").alias("v"))
        folded = latest.groupBy("run_id").agg(
            F.to_json(F.map_from_entries(F.collect_list(F.struct("k", J.parse("v"))))).alias(c)
        )
        base = base.join(folded, "run_id", "left").withColumn(c, F.coalesce(F.col(c), F.lit("{}")))
    return base


# Attribute name -> search parameter(s) for list-style run filters.
FILTER_ATTRIBUTES = {
    "run_id": ("id", "run_id"), "workflow_id": ("id", "workflow_id"), "campaign_id": ("id", "campaign_id"),
    "date_range": ("range", ("start", "end")), "disposition": ("list", "dispositions"),
    "status": ("text", "status"), "tags": ("list", "tags"), "phone_number": ("text", "number"),
    "duration": ("range", ("min_duration", "max_duration")), "tokenUsage": ("range", ("min_cost", "max_cost")),
}
USAGE_VIEW_ATTRIBUTES = ("run_id", "workflow_id", "campaign_id", "date_range", "disposition", "duration", "phone_number")


def filter_runs(runs: DataFrame, filters: Sequence[dict], allowed: Sequence[str] | None = None, **paging) -> DataFrame:
    """AND of ``[{attribute, type, value}, ...]`` filters, then sorted and paged like ``search_runs``.

    Unknown or disallowed attributes, values of the wrong shape and empty
    values are ignored.  Range values are ``{"min": .., "max": ..}`` (or
    ``{"start": .., "end": ..}`` for dates).
    """
    params: dict = {}
    for f in filters or []:
        name, value = f.get("attribute"), f.get("value")
        if name not in FILTER_ATTRIBUTES or (allowed is not None and name not in allowed) or value in (None, "", [], {}):
            continue
        kind, target = FILTER_ATTRIBUTES[name]
        if kind == "id" and isinstance(value, (int, str)) and str(value).isdigit():
            params[target] = int(value)
        elif kind == "list" and isinstance(value, (list, tuple)):
            params[target] = [str(v) for v in value if v not in (None, "")]
        elif kind == "text" and isinstance(value, str):
            params[target] = value
        elif kind == "range" and isinstance(value, dict):
            lo_key, hi_key = ("start", "end") if name == "date_range" else ("min", "max")
            lo, hi = value.get(lo_key), value.get(hi_key)
            if lo not in (None, ""):
                params[target[0]] = lo if name == "date_range" else float(lo)
            if hi not in (None, ""):
                params[target[1]] = hi if name == "date_range" else float(hi)
    return search_runs(runs, **params, **paging)


def reportable_runs(
    runs: DataFrame, workflow_id: int | None = None, campaign_id: int | None = None, start=None, end=None
) -> DataFrame:
    """Completed runs with a recorded cost duration for exactly one workflow or campaign, newest first."""
    if (workflow_id is None) == (campaign_id is None):
        raise ValueError("give exactly one of workflow_id and campaign_id")
    r = runs.where(F.col("workflow_id") == workflow_id) if workflow_id is not None else runs.where(F.col("campaign_id") == campaign_id)
    r = r.where(F.col("is_completed") == F.lit(True))
    if start is not None:
        r = r.where(F.col("created_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        r = r.where(F.col("created_at") <= F.lit(end).cast("timestamp"))
    p = parsed_runs(r).where(J.node("c", "$.call_duration_seconds").isNotNull())
    return p.drop("u", "c", "i", "g", "a").orderBy(F.col("created_at").desc(), F.col("id").desc())


def list_active(table: DataFrame, organization_id: int, order_col: str = "created_at", **equals) -> DataFrame:
    """A tenant's rows that are not soft-deleted (``is_active``), with optional equality filters, newest first."""
    t = table.where((F.col("organization_id") == organization_id) & (F.col("is_active") == F.lit(True)))
    for col, value in equals.items():
        if value is not None:
            t = t.where(F.col(col) == value)
    return t.orderBy(F.col(order_col).desc(), F.col("id").desc())


def compare_versions(runs: DataFrame, definitions: DataFrame) -> DataFrame:
    """Outcome, duration, cost and review score of each workflow's graph versions, over its completed runs.

    Only JSON numbers count towards the figures.  ``mean_score`` is over all
    review entries, so a run with two counts twice.
    """
    p = parsed_runs(runs.where("is_completed"))
    scores = F.transform(F.try_variant_get("a", "$.qa_results", "array<variant>"), lambda q: J.number_field(q, "$.score"))
    p = p.select(
        "workflow_id", "definition_id", "created_at", J.string_field("g", "$.mapped_call_disposition").alias("disposition"),
        J.number_field("c", "$.call_duration_seconds").alias("seconds"), J.number_field("c", "$.total_cost_usd").alias("usd"),
        F.filter(scores, lambda s: s.isNotNull()).alias("scores"))
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + s)
    g = p.groupBy("workflow_id", "definition_id").agg(
        F.count(F.lit(1)).alias("runs"),
        (F.count_if(F.col("disposition") == "XFER") / F.count(F.lit(1))).alias("transfer_share"),
        F.median("seconds").alias("median_seconds"), F.avg("usd").alias("mean_usd"),
        F.try_divide(F.sum(total), F.sum(F.when(F.col("scores").isNotNull(), F.size("scores")))).alias("mean_score"),
        F.min("created_at").alias("first_run_at"), F.max("created_at").alias("last_run_at"))
    versions = definitions.select(F.col("id").alias("definition_id"), "version_number")
    return g.join(versions, "definition_id", "left").select(
        "workflow_id", "definition_id", "version_number", "runs", "transfer_share", "median_seconds", "mean_usd", "mean_score",
        "first_run_at", "last_run_at")
