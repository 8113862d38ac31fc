"""Daily reports per organization and local calendar day.

A run belongs to its workflow's organization and its day is the local date of
``created_at`` in the organization's zone (invalid names mean UTC).  Each
report is a partial + final hash aggregation on (organization, day); only the
per-day counters cross the shuffle, so a hot tenant costs one larger map-side
combine, not a skewed reducer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J
from voxframe.functions.time import daylight_rules, is_daylight, local_date, local_wallclock, utc_offset_seconds, valid_zone
from voxframe.operators.runs import parsed_runs, report_fields
from voxframe.functions.numbers import round_half_even

DURATION_BUCKETS = ("0-10", "10-30", "30-60", "60-120", "120-180", ">180")


def organization_zones(organizations: DataFrame) -> DataFrame:
    return organizations.select(F.col("id").alias("organization_id"), valid_zone("timezone").alias("zone"))


def runs_by_local_day(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Runs of existing workflows with ``organization_id``, ``zone`` and local ``day``."""
    owners = workflows.select(F.col("id").alias("workflow_id"), "organization_id")
    return (
        runs.join(owners, "workflow_id", "inner")
        .join(organization_zones(organizations), "organization_id", "left")
        .withColumn("zone", F.coalesce("zone", F.lit("UTC")))
        .withColumn("day", local_date("created_at", "zone"))
    )


def daily_call_report(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Runs and XFER transfers per organization and local day."""
    r = runs_by_local_day(runs, workflows, organizations)
    xfer = J.get(J.parse("gathered_context"), "$.mapped_call_disposition") == F.lit("XFER")
    return r.groupBy("organization_id", "day").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.coalesce(xfer, F.lit(False))).alias("xfer_runs"),
    )


def disposition_distribution(
    runs: DataFrame, workflows: DataFrame, organizations: DataFrame, top: int = 5
) -> DataFrame:
    """Top ``top`` disposition codes per organization and day, an ``Other`` bucket and percents."""
    r = runs_by_local_day(runs, workflows, organizations).select("id", "organization_id", "day")
    codes = report_fields(runs).select(F.col("run_id").alias("id"), F.col("disposition").alias("code"))
    counts = r.join(codes, "id").groupBy("organization_id", "day", "code").agg(F.count(F.lit(1)).alias("runs"))
    day = Window.partitionBy("organization_id", "day")
    ranked = counts.withColumn(
        "rank", F.row_number().over(day.orderBy(F.col("runs").desc(), F.col("code").asc()))
    ).withColumn("day_total", F.sum("runs").over(day))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= top, F.col("rank")).otherwise(top + 1))
    rolled = ranked.groupBy("organization_id", "day", "rank").agg(
        F.when(F.col("rank") <= top, F.first("code")).otherwise(F.lit("Other")).alias("code"),
        F.sum("runs").alias("runs"),
        F.first("day_total").alias("day_total"),
    )
    return rolled.select(
        "organization_id",
        "day",
        "code",
        F.col("rank").cast("int").alias("rank"),
        F.col("runs").cast("long").alias("runs"),
        round_half_even(F.col("runs") / F.col("day_total") * 100, 2).alias("percent"),
    )


def duration_bucket(d):
    return (
        F.when(d < 10, "0-10")
        .when(d < 30, "10-30")
        .when(d < 60, "30-60")
        .when(d < 120, "60-120")
        .when(d < 180, "120-180")
        .otherwise(">180")
    )


def duration_histogram(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Six duration buckets per organization and day, all present, with percents."""
    r = parsed_runs(runs_by_local_day(runs, workflows, organizations))
    present = J.node("c", "$.call_duration_seconds").isNotNull()
    d = J.numeric_text_field("c", "$.call_duration_seconds")
    d = F.when(~present, F.lit(0.0)).otherwise(d)
    counted = (
        r.select("organization_id", "day", duration_bucket(d).alias("bucket"), d.isNotNull().alias("ok"))
        .groupBy("organization_id", "day")
        .agg(
            *[F.count_if(F.col("ok") & (F.col("bucket") == b)).alias(f"b{i}") for i, b in enumerate(DURATION_BUCKETS)],
            F.count_if("ok").alias("counted"),
        )
    )
    stack = F.explode(
        F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"b{i}").alias("runs")) for i, b in enumerate(DURATION_BUCKETS)])
    )
    out = counted.select("organization_id", "day", "counted", stack.alias("s"))
    return out.select(
        "organization_id",
        "day",
        F.col("s.bucket").alias("bucket"),
        F.col("s.runs").cast("long").alias("runs"),
        F.when(F.col("counted") > 0, round_half_even(F.col("s.runs") / F.col("counted") * 100, 2))
        .otherwise(F.lit(0.0))
        .alias("percent"),
    )


def export_daily_runs(
    runs: DataFrame, workflows: DataFrame, organizations: DataFrame, date: str | _dt.date
) -> DataFrame:
    """One local day's runs as report rows (phone, disposition, duration, ids, workflow name)."""
    day = _dt.date.fromisoformat(str(date))
    lo = _dt.datetime.combine(day - _dt.timedelta(days=1), _dt.time())
    hi = _dt.datetime.combine(day + _dt.timedelta(days=2), _dt.time())
    # A UTC window that holds the local day in every zone (offsets stay within
    # ±14 h); it reaches the Parquet scan as a pushed filter before the exact
    # local-date test.
    near = runs.where((F.col("created_at") >= F.lit(lo)) & (F.col("created_at") < F.lit(hi)))
    owners = workflows.select(F.col("id").alias("workflow_id"), "organization_id", F.col("name").alias("workflow_name"))
    r = (
        parsed_runs(near.join(owners, "workflow_id", "inner"))
        .join(organization_zones(organizations), "organization_id", "left")
        .withColumn("zone", F.coalesce("zone", F.lit("UTC")))
        .where(local_date("created_at", "zone") == F.lit(day))
    )
    disp = F.when(J.node("g", "$.mapped_call_disposition").isNull(), F.lit("UNKNOWN")).when(
        J.is_json_null("g", "$.mapped_call_disposition"), F.lit("null")
    ).otherwise(J.get("g", "$.mapped_call_disposition"))
    phone = F.coalesce(J.get("g", "$.customer_phone_number"), J.get("i", "$.phone_number"), F.lit(""))
    return r.select(
        "organization_id",
        F.col("id").alias("run_id"),
        "workflow_id",
        "workflow_name",
        "campaign_id",
        F.translate(phone, "'\"", "").alias("phone"),
        F.translate(disp, "'\"", "").alias("disposition"),
        F.coalesce(J.numeric_text_field("c", "$.call_duration_seconds"), F.lit(0.0)).alias("duration_seconds"),
    )


def daily_usage(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Completed runs per organization and local day, plus a per-organization total (day null)."""
    r = parsed_runs(runs_by_local_day(runs.where(F.col("is_completed") == F.lit(True)), workflows, organizations))
    usd = J.number_field("c", "$.total_cost_usd")
    credits = J.number_field("c", "$.credits")
    credits = F.when(credits.isNull() | (credits == 0), usd * 100).otherwise(credits)
    secs = F.coalesce(J.numeric_text_field("c", "$.call_duration_seconds"), F.lit(0.0))
    base = r.select("organization_id", "day", secs.alias("secs"), usd.alias("usd"), credits.alias("credits"))
    agg = base.rollup("organization_id", "day").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("calls"),
        F.sum("secs").alias("secs"),
        F.sum("usd").alias("usd"),
        F.sum("credits").alias("credits"),
    )
    return agg.where(F.col("_g") < 2).select(
        "organization_id",
        "day",
        "calls",
        round_half_even(F.col("secs") / 60, 1).alias("minutes"),
        round_half_even(F.coalesce("usd", F.lit(0.0)), 2).alias("usd"),
        round_half_even(F.coalesce("credits", F.lit(0.0)), 0).alias("credits"),
    )


def _offset_text(seconds):
    a = F.abs(seconds)
    h = F.floor(a / 3600).cast("long")
    m = F.floor((a % 3600) / 60).cast("long")
    sign = F.when(seconds < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, h.cast("string"), F.lit("h"), F.when(m > 0, F.concat(m.cast("string"), F.lit("m"))).otherwise(F.lit("")))


def local_call_times(runs: DataFrame, workflows: DataFrame, organizations: DataFrame) -> DataFrame:
    """Start time of each run in its organization's zone, with DST flag and UTC offset."""
    owners = workflows.select(F.col("id").alias("workflow_id"), "organization_id")
    zones = organization_zones(organizations)
    r = runs.join(owners, "workflow_id", "inner").join(zones, "organization_id", "inner").withColumn("year", F.year("created_at"))
    r = r.join(daylight_rules(zones), ["zone", "year"], "left")
    off = utc_offset_seconds("created_at", "zone")
    return r.select(
        F.col("id").alias("run_id"),
        "zone",
        local_wallclock("created_at", "zone").cast("timestamp_ntz").alias("local_time"),
        is_daylight("created_at").alias("is_dst"),
        _offset_text(off).alias("offset"),
    )


def export_run_report(
    runs: DataFrame, workflows: DataFrame, workflow_id: int | None = None, campaign_id: int | None = None,
    base_url: str = "",
) -> DataFrame:
    """Wide report of one workflow's or campaign's completed runs, newest first.

    Fixed run columns, then one column per extracted-variable key in order of
    first appearance (the key list is the only thing collected to the driver), then the tags joined by ``", "`` and
    two artifact links that are empty without a public access token.  Every
    value is text; missing values are ``""``.  Rows map straight onto the
    columns, so no pivot shuffle is needed.
    """
    r = runs.where(F.col("state") == "completed")
    if workflow_id is not None:
        r = r.where(F.col("workflow_id") == workflow_id)
    if campaign_id is not None:
        r = r.where(F.col("campaign_id") == campaign_id)
    p = parsed_runs(r.join(workflows.select(F.col("id").alias("workflow_id"), F.col("name").alias("workflow_name")), "workflow_id", "left"))
    variables = F.coalesce(J.string_map(J.node("g", "$.extracted_variables")), F.create_map().cast("map<string,string>"))
    p = p.withColumn("_vars", variables)
    keys = [
        row["k"] for row in p.select("created_at", F.explode(F.map_keys("_vars")).alias("k"))
        .groupBy("k").agg(F.min("created_at").alias("first")).orderBy("first", "k").collect()
    ]
    token = F.col("public_access_token")

    def text(c):
        return F.coalesce(c.cast("string"), F.lit(""))

    def link(kind):
        url = F.concat(F.lit(base_url.rstrip("/")), F.lit("/api/runs/"), F.col("id").cast("string"), F.lit(f"/{kind}?token="), token)
        return F.when(token.isNotNull() & (token != ""), url).otherwise(F.lit(""))
    fixed = [
        text(F.col("id")).alias("run_id"),
        text(F.col("workflow_name")).alias("workflow_name"),
        text(F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")).alias("created_at"),
        text(F.coalesce(J.get("g", "$.customer_phone_number"), J.get("i", "$.phone_number"), J.get("i", "$.caller_number"))).alias("phone_number"),
        text(F.col("call_type")).alias("call_type"),
        text(J.get("g", "$.mapped_call_disposition")).alias("disposition"),
        text(J.get("c", "$.call_duration_seconds")).alias("duration_seconds"),
        text(J.get("c", "$.total_cost_usd")).alias("cost_usd"),
    ]
    var_cols = [text(F.element_at("_vars", F.lit(k))).alias(k) for k in keys]
    tags = F.array_join(F.coalesce(J.get("g", "$.call_tags", "array<string>"), F.array().cast("array<string>")), ", ")
    return p.orderBy(F.col("created_at").desc(), F.col("id").desc()).select(
        *fixed, *var_cols, tags.alias("tags"), link("recording").alias("recording_url"), link("transcript").alias("transcript_url"))


def convert_times(df: DataFrame, ts_col: str, from_zone: str, to_zone: str) -> DataFrame:
    """Wall-clock ``ts_col`` in ``from_zone`` shown in ``to_zone``, with the DST flag and the offset difference.

    Adds ``converted`` (wall clock in ``to_zone``), ``is_dst`` (in ``to_zone``)
    and ``offset_change`` such as ``+5h30m``.  Invalid zone names mean UTC.
    """
    src, dst = valid_zone(F.lit(from_zone)), valid_zone(F.lit(to_zone))
    instant = F.to_utc_timestamp(F.col(ts_col), src)
    change = utc_offset_seconds(instant, dst) - utc_offset_seconds(instant, src)
    rules = daylight_rules(df.sparkSession.range(1).select(dst.alias("zone"))).select(F.col("year").alias("_year"), F.col("changes").alias("_changes"))
    return df.join(rules, F.year(instant) == F.col("_year"), "left").select(
        *df.columns, local_wallclock(instant, dst).cast("timestamp_ntz").alias("converted"),
        is_daylight(instant, "_changes").alias("is_dst"), _offset_text(change).alias("offset_change"))


def hourly_call_volume(runs: DataFrame, workflows: DataFrame, organizations: DataFrame, run_logs: DataFrame) -> DataFrame:
    """Calls per organization by local weekday (Monday 0) and hour, with connected share and mean duration.

    A call is connected when its terminal carrier status is ``completed``;
    runs without callbacks (web and chat) count as calls only.  Duration is
    ``cost_info.call_duration_seconds`` where numeric.  Useful for choosing
    campaign calling windows.
    """
    from voxframe.operators.events import track_run_states

    r = parsed_runs(runs_by_local_day(runs, workflows, organizations))
    local = local_wallclock("created_at", "zone")
    states = track_run_states(run_logs).select(F.col("run_id").alias("id"), "terminal_status")
    x = r.select("id", "organization_id", ((F.dayofweek(local) + 5) % 7).alias("weekday"), F.hour(local).alias("hour"),
                 J.numeric_text_field("c", "$.call_duration_seconds").alias("d")).join(states, "id", "left")
    g = x.groupBy("organization_id", "weekday", "hour").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("terminal_status") == "completed").alias("connected"),
        F.count_if(F.col("terminal_status").isNotNull()).alias("with_outcome"),
        F.avg("d").alias("mean_duration"),
    )
    return g.select(
        "organization_id", F.col("weekday").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"), "calls",
        "connected",
        F.when(F.col("with_outcome") > 0, round_half_even(F.col("connected") / F.col("with_outcome"), 4)).alias("connected_share"),
        round_half_even("mean_duration", 2).alias("mean_duration_s"),
    )
