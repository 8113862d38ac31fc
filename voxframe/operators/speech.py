"""Speech-to-text comparison: provider events to words, speaker segments, clip statistics.

Three event formats are understood: ``Results`` messages with
``channel.alternatives`` (final results only), ``AddTranscript`` messages with
word and punctuation items (punctuation joins the previous word), and
``TurnInfo`` messages whose ``EndOfTurn`` carries the turn's words.  The first
alternative is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxframe.functions import json as J

_WORD = "struct<word:string,start:double,end:double,confidence:double,speaker:string>"


def normalize_stt(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(words, transcripts) from ``capture_events`` rows."""
    v = events.withColumn("v", J.parse("message"))
    t = F.col("event_type")
    # Results: final only.
    res = v.where((t == "Results") & (J.get("v", "$.is_final", "boolean") == F.lit(True))).select(
        "clip", "provider", "event_no",
        F.try_variant_get("v", "$.channel.alternatives[0].words", "array<struct<word:string,start:double,end:double,confidence:double,speaker:string>>").alias("ws"),
        J.get("v", "$.channel.alternatives[0].transcript").alias("text"),
    )
    res_words = res.select("clip", "provider", "event_no", F.posexplode("ws").alias("i", "w")).select(
        "clip", "provider", "event_no", "i", "w.word", "w.start", "w.end", "w.confidence", "w.speaker")
    # AddTranscript: items of type word or punctuation.
    items = v.where(t == "AddTranscript").select(
        "clip", "provider", "event_no",
        F.posexplode(F.try_variant_get("v", "$.results", "array<variant>")).alias("i", "item"),
    ).select(
        "clip", "provider", "event_no", "i", J.get("item", "$.type").alias("kind"),
        J.get("item", "$.alternatives[0].content").alias("word"), J.get("item", "$.start_time", "double").alias("start"),
        J.get("item", "$.end_time", "double").alias("end"), J.get("item", "$.alternatives[0].confidence", "double").alias("confidence"),
        J.get("item", "$.alternatives[0].speaker").alias("speaker"),
    )
    sm_words = items.where(F.col("kind") == "word").drop("kind")
    # TurnInfo EndOfTurn: the turn's words and transcript.
    turns = v.where((t == "TurnInfo") & (J.get("v", "$.event") == "EndOfTurn")).select(
        "clip", "provider", "event_no",
        F.try_variant_get("v", "$.words", "array<struct<word:string,start:double,end:double,confidence:double,speaker:string>>").alias("ws"),
        J.get("v", "$.transcript").alias("text"),
    )
    turn_words = turns.select("clip", "provider", "event_no", F.posexplode("ws").alias("i", "w")).select(
        "clip", "provider", "event_no", "i", "w.word", "w.start", "w.end", "w.confidence", "w.speaker")
    words = res_words.unionByName(sm_words).unionByName(turn_words)
    order = Window.partitionBy("clip", "provider").orderBy("event_no", "i")
    words = words.withColumn("word_no", F.row_number().over(order).cast("int")).drop("event_no", "i")
    # Transcripts: final results and end-of-turn texts joined by spaces; Speechmatics
    # words joined with punctuation glued to the previous word.
    texts = res.select("clip", "provider", "event_no", F.lit(0).alias("i"), "text").unionByName(
        turns.select("clip", "provider", "event_no", F.lit(0).alias("i"), "text"))
    sm_tokens = items.where(F.col("kind").isin("word", "punctuation")).select(
        "clip", "provider", "event_no", "i",
        F.when(F.col("kind") == "punctuation", F.col("word")).otherwise(F.concat(F.lit(" "), F.col("word"))).alias("text"))
    tx1 = texts.groupBy("clip", "provider").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("event_no", "i", "text"))), lambda s: s["text"]), " ").alias("transcript"))
    tx2 = sm_tokens.groupBy("clip", "provider").agg(
        F.trim(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("event_no", "i", "text"))), lambda s: s["text"]), "")).alias("transcript"))
    duration = words.groupBy("clip", "provider").agg(F.max("end").alias("duration"))
    transcripts = tx1.unionByName(tx2).join(duration, ["clip", "provider"], "left")
    return words.select("clip", "provider", "word_no", "word", "start", "end", "confidence", "speaker"), transcripts


def speaker_segments(words: DataFrame) -> DataFrame:
    """Consecutive words of one speaker joined into (speaker, text, start, end) segments."""
    w = Window.partitionBy("clip", "provider").orderBy("word_no")
    change = ~F.coalesce(F.lag("speaker").over(w).eqNullSafe(F.col("speaker")), F.lit(False))
    s = words.withColumn("segment_no", F.sum(change.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return s.groupBy("clip", "provider", "segment_no").agg(
        F.first("speaker").alias("speaker"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("word_no", "word"))), lambda x: x["word"]), " ").alias("text"),
        F.min("start").alias("start"),
        F.max_by("end", "word_no").alias("end"),
    ).withColumn("segment_no", F.col("segment_no").cast("int"))


def compare_stt(words: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per clip and provider: duration, speakers, words; flags clips whose providers disagree on speakers."""
    per = words.groupBy("clip", "provider").agg(
        F.count_distinct("speaker").alias("speakers"), F.count(F.lit(1)).alias("words"))
    per = transcripts.select("clip", "provider", "duration").join(per, ["clip", "provider"], "full_outer")
    per = per.withColumn("speakers", F.coalesce("speakers", F.lit(0))).withColumn("words", F.coalesce("words", F.lit(0)))
    clip = Window.partitionBy("clip")
    return per.withColumn("speaker_mismatch", F.min("speakers").over(clip) != F.max("speakers").over(clip))


def stt_event_at(probes: DataFrame, events: DataFrame) -> DataFrame:
    """As-of lookup: for each probe (clip, provider, t) the last event at or before ``t``.

    Events and probes are unioned and ordered by time per (clip, provider),
    events before probes at equal times; ``last(ignorenulls)`` carries the
    latest event forward.
    """
    e = events.select("clip", "provider", F.col("t"), F.lit(0).alias("_k"), F.col("event_no"), F.col("event_type"),
                      F.lit(None).cast("long").alias("probe_id"))
    p = probes.select("clip", "provider", "t", F.lit(1).alias("_k"), F.lit(None).cast("int").alias("event_no"),
                      F.lit(None).cast("string").alias("event_type"), "probe_id")
    w = Window.partitionBy("clip", "provider").orderBy("t", "_k", "event_no").rowsBetween(Window.unboundedPreceding, 0)
    u = e.unionByName(p).withColumn("at_event", F.last(F.when(F.col("_k") == 0, F.struct("event_no", "event_type", "t")), ignorenulls=True).over(w))
    return u.where(F.col("_k") == 1).select("clip", "provider", "probe_id", "t", F.col("at_event.event_no").alias("event_no"),
                                            F.col("at_event.event_type").alias("event_type"), F.col("at_event.t").alias("event_t"))
