"""Conversation text for model prompts and repair of model output.

``conversation_history`` flattens a run's feedback log into ``role: text``
lines; ``repair_json`` turns free model output into a JSON object or array.
The parse attempts that Spark can express (whole text, fenced block) run
natively; only texts needing a balanced-bracket scan reach the pandas UDF.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from voxframe.functions import json as J
from voxframe.operators.events import sequenced_feedback

TOOL_REPLY_LIMIT = 2000
_FENCED = re.compile(r"```(?:json)?\s*(.*?)\s*```", re.S)


def tool_reply(result: str = "$.result") -> Column:
    """A tool's reply in the parsed payload ``p`` without its wrapping: its ``data`` if there is any, else all but the status."""
    node = J.node("p", result)
    reply = F.when(J.kind("p", result) == "STRING", J.parse(J.get("p", result))).otherwise(node)
    fields = F.try_variant_get(reply, "$", "map<string,variant>")
    data = J.node(reply, "$.data")
    rest = F.to_json(F.map_filter(fields, lambda k, _: ~k.isin("status", "status_code")))
    text = F.when(J.kind(reply, "$.data") == "STRING", J.get(reply, "$.data")).when(data.isNotNull(), J.to_text(data))
    return F.coalesce(text, rest, J.get("p", result), J.to_text(node))


def conversation_history(run_logs: DataFrame) -> DataFrame:
    """Role-prefixed history per run: user and assistant turns and tool replies.

    A reply is named after its tool, also where only the call's start holds the name, and
    is cut after 2,000 characters.  Replies of tools that only move to another node are left out.
    """
    s = sequenced_feedback(run_logs, reply=tool_reply())
    named = F.first("function_name", ignorenulls=True).over(Window.partitionBy("run_id", "tool_call_id").orderBy("position").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing))
    name = F.coalesce("function_name", F.when(F.col("tool_call_id").isNotNull(), named), F.lit("unknown"))
    reply = F.coalesce("reply", F.lit(""))
    cut = F.when(F.length(reply) > TOOL_REPLY_LIMIT, F.concat(F.substring(reply, 1, TOOL_REPLY_LIMIT), F.lit("...(truncated)"))).otherwise(reply)
    line = (
        F.when((F.col("type") == "rtf-user-transcription") & F.col("final"), F.concat(F.lit("user: "), F.col("text")))
        .when(F.col("type") == "rtf-bot-text", F.concat(F.lit("assistant: "), F.col("text")))
        .when((F.col("type") == "rtf-function-call-end") & ~F.lower(name).startswith("transition"),
              F.concat(F.lit("tool "), name, F.lit(": "), cut))
    )
    lines = s.select("run_id", "position", line.alias("line")).where(F.col("line").isNotNull())
    return lines.groupBy("run_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "line"))), lambda x: x["line"]), "\n").alias("history"),
        F.count(F.lit(1)).alias("messages"),
    )


_DECODER = json.JSONDecoder()


def _value(text: str, begins: str = "") -> dict | list | None:
    """The object or array that a text is, or with ``begins`` the first one in it that starts so."""
    for at in (m.start() for m in re.finditer(re.escape(begins), text)) if begins else [0]:
        try:
            value, end = _DECODER.raw_decode(text, at)
        except (ValueError, RecursionError):
            continue
        if isinstance(value, (dict, list)) and (begins or end == len(text)):
            return value
    return None


def repair_text(text: str | None) -> tuple[str, str]:
    """(JSON text, method) for one model output: all of it, a fenced block, or the first object or array in it."""
    text = (text or "").strip()
    if not text:
        return "{}", "blank"
    block = _FENCED.search(text)
    for method, part, begins in (("whole", text, ""), ("fence", block[1] if block else "", ""), ("braces", text, "{"), ("brackets", text, "[")):
        value = _value(part, begins)
        if value is not None:
            return json.dumps(value), method
    return json.dumps({"raw": text}), "raw"


_REPAIRED = T.StructType([T.StructField("json", T.StringType()), T.StructField("method", T.StringType())])


@pandas_udf(_REPAIRED)
def _repair_udf(texts: pd.Series) -> pd.DataFrame:
    out = [repair_text(t) for t in texts]
    return pd.DataFrame(out, columns=["json", "method"])


def repair_json_column(df: DataFrame, col: str) -> DataFrame:
    """Add ``repaired`` (JSON text) and ``method`` for the text column ``col``."""
    v = J.parse(col)
    whole_ok = F.schema_of_variant(v).startswith("OBJECT") | F.schema_of_variant(v).startswith("ARRAY")
    blank = F.col(col).isNull() | (F.regexp_replace(F.col(col), r"(?U)\s", "") == "")
    native = df.select("*", F.when(blank, F.lit("{}")).when(whole_ok, F.to_json(v)).alias("_n"),
                       F.when(blank, F.lit("blank")).when(whole_ok, F.lit("whole")).alias("_m"))
    done = native.where(F.col("_n").isNotNull()).withColumnRenamed("_n", "repaired").withColumnRenamed("_m", "method")
    rest = native.where(F.col("_n").isNull()).drop("_n", "_m").withColumn("_r", _repair_udf(F.col(col)))
    rest = rest.select("*", F.col("_r.json").alias("repaired"), F.col("_r.method").alias("method")).drop("_r")
    return done.unionByName(rest)


def repair_json(run_logs: DataFrame) -> DataFrame:
    """Repair the tool-call results recorded in the feedback log."""
    ends = run_logs.where(F.col("type") == "rtf-function-call-end").dropDuplicates(["run_id", "log", "seq"])
    p = J.parse("payload")
    text = F.when(J.kind(p, "$.result") == "STRING", J.get(p, "$.result")).otherwise(J.to_text(J.node(p, "$.result")))
    base = ends.select("run_id", "seq", text.alias("text"))
    return repair_json_column(base, "text").select("run_id", "seq", "text", "repaired", "method")




def _alnum_positions(text: str) -> tuple[str, list[int]]:
    chars, pos = [], []
    for i, ch in enumerate(text):
        if ch.isalnum():
            chars.append(ch)
            pos.append(i)
    return "".join(chars), pos


def realign_text(reference: str | None, spoken: str | None) -> str | None:
    """Spoken text with spacing and punctuation taken from the reference text.

    The spoken letters and digits must appear, in order and unchanged, as a
    contiguous run of the reference's letters and digits (the last such run
    wins); the result is the reference's text over that run.  Otherwise the
    spoken text is returned unchanged.
    """
    if not reference or not spoken:
        return spoken
    ref_alnum, ref_pos = _alnum_positions(reference)
    spoken_alnum, _ = _alnum_positions(spoken)
    at = ref_alnum.rfind(spoken_alnum)
    if at < 0 or not spoken_alnum:
        return spoken
    return reference[ref_pos[at]: ref_pos[at + len(spoken_alnum) - 1] + 1]


@pandas_udf(T.StringType())
def _realign_udf(reference: pd.Series, spoken: pd.Series) -> pd.Series:
    return pd.Series([realign_text(r, s) for r, s in zip(reference, spoken)], dtype=object)


MIN_ALNUM = 10


def realign_transcripts(df: DataFrame, reference_col: str, spoken_col: str) -> DataFrame:
    """Add ``realigned``: the spoken transcript with the reference's spacing and punctuation.

    Rows stay unchanged (decided natively, without Python) when the spoken
    text already occurs in the reference, has fewer than ten letters and
    digits, or has more of them than the reference; only the rest are
    aligned in the pandas UDF.
    """
    def alnum(c):
        return F.regexp_replace(F.col(c), r"[^\p{L}\p{N}]", "")

    ref, spoken = F.col(reference_col), F.col(spoken_col)
    keep = (
        ref.isNull() | spoken.isNull() | ref.contains(spoken)
        | (F.length(alnum(spoken_col)) < MIN_ALNUM) | (F.length(alnum(reference_col)) < F.length(alnum(spoken_col)))
    )
    done = df.where(keep).withColumn("realigned", spoken)
    rest = df.where(~keep).withColumn("realigned", _realign_udf(ref, spoken))
    return done.unionByName(rest)
