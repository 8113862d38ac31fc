"""Text-chat sessions: the visible branch after a rewind, and its call-event form.

``turns``: session_id, turn_id, position, role (user, assistant, system),
text, created_at, completed.  ``sessions``: session_id, cursor_turn_id (null
when the session was never rewound).  Turns after the cursor belong to the
discarded branch until the next message is sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visible_chat_turns(turns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every turn flagged visible or discarded, and the last completed visible turn."""
    cursor = turns.join(sessions, (turns["session_id"] == sessions["session_id"]) & (turns["turn_id"] == sessions["cursor_turn_id"])).select(
        turns["session_id"], F.col("position").alias("cursor_position")
    )
    t = turns.join(cursor, "session_id", "left")
    visible = F.col("cursor_position").isNull() | (F.col("position") <= F.col("cursor_position"))
    t = t.withColumn("visible", visible)
    last_done = F.max(F.when(F.col("visible") & F.col("completed"), F.col("position"))).over(Window.partitionBy("session_id"))
    return t.select(
        "session_id", "turn_id", "position", "role", "visible",
        (F.col("position") == last_done).alias("is_last_completed"),
    )


def chat_to_events(turns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Visible turns as call events in time order; a transition to the node last emitted is dropped."""
    vis = visible_chat_turns(turns, sessions).where("visible").select("session_id", "turn_id")
    t = turns.join(vis, ["session_id", "turn_id"])
    kind = (
        F.when(F.col("role") == "user", "rtf-user-transcription")
        .when(F.col("role") == "assistant", "rtf-bot-text")
        .otherwise("rtf-node-transition")
    )
    node = F.when(F.col("role") == "system", F.concat(F.lit("node-"), F.substring(F.md5(F.coalesce("text", F.lit(""))), 1, 8)))
    e = t.select("session_id", "turn_id", "position", "created_at", kind.alias("type"), node.alias("node_id"), "text")
    w = Window.partitionBy("session_id").orderBy("created_at", "position")
    last_node = F.last("node_id", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    e = e.withColumn("_prev_node", last_node)
    e = e.where(~((F.col("type") == "rtf-node-transition") & F.coalesce(F.col("node_id") == F.col("_prev_node"), F.lit(False))))
    return e.select(
        "session_id", F.row_number().over(w).cast("long").alias("seq"), "turn_id", "type", "created_at", "node_id",
        F.when(F.col("type") != "rtf-node-transition", F.col("text")).alias("text"),
        (F.col("type") == "rtf-user-transcription").alias("final"),
    )
