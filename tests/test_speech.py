"""Speech-to-text normalisation on made-up provider events."""

from __future__ import annotations

import hashlib
import json

from voxframe.operators import speech as SP
from voxframe.sources.stt import capture_events


def _w(word, start, speaker):
    return {"word": word, "start": start, "end": start + 0.2, "confidence": 0.9, "speaker": speaker}


def _captures(spark):
    nova = [
        {"type": "Results", "is_final": False, "channel": {"alternatives": [{"transcript": "hel", "words": [_w("hel", 0.0, "0")]}]}},
        {"type": "Results", "is_final": True, "start": 0.0, "duration": 0.6,
         "channel": {"alternatives": [{"transcript": "hello there", "words": [_w("hello", 0.0, "0"), _w("there", 0.3, "0")]}]}},
        {"type": "Results", "is_final": True, "start": 1.0, "duration": 0.3,
         "channel": {"alternatives": [{"transcript": "hi", "words": [_w("hi", 1.0, "1")]}]}},
    ]
    sm = [{"type": "AddTranscript", "metadata": {"end_time": 1.2}, "results": [
        {"type": "word", "start_time": 0.0, "end_time": 0.2, "alternatives": [{"content": "hello", "confidence": 0.8, "speaker": "S1"}]},
        {"type": "punctuation", "start_time": 0.2, "end_time": 0.2, "alternatives": [{"content": ",", "speaker": "S1"}]},
        {"type": "word", "start_time": 0.3, "end_time": 0.5, "alternatives": [{"content": "there", "confidence": 0.8, "speaker": "S1"}]},
    ]}]
    rows = [("c1", "nova", ["b", "a"], [json.dumps(e) for e in nova]), ("c1", "speechmatics", None, [json.dumps(e) for e in sm])]
    return spark.createDataFrame(rows, "clip string, provider string, keyterms array<string>, events array<string>")


def test_variant_ids_hash_sorted_key_terms(spark):
    ev = {(r.provider, r.event_no): r.variant for r in capture_events(_captures(spark)).collect()}
    assert ev[("nova", 0)] == hashlib.sha256(b"a,b").hexdigest()[:8]
    assert ev[("speechmatics", 0)] == hashlib.sha256(b"").hexdigest()[:8]


def test_words_transcripts_segments_and_comparison(spark):
    words, transcripts = SP.normalize_stt(capture_events(_captures(spark)))
    got = sorted((r.provider, r.word_no, r.word, r.speaker) for r in words.collect())
    assert got == [("nova", 1, "hello", "0"), ("nova", 2, "there", "0"), ("nova", 3, "hi", "1"),
                   ("speechmatics", 1, "hello", "S1"), ("speechmatics", 2, "there", "S1")]
    tx = {r.provider: r.transcript for r in transcripts.collect()}
    assert tx == {"nova": "hello there hi", "speechmatics": "hello, there"}
    segs = sorted((r.provider, r.segment_no, r.speaker, r.text, r.end) for r in SP.speaker_segments(words).collect())
    assert segs[0] == ("nova", 1, "0", "hello there", 0.5) and segs[1] == ("nova", 2, "1", "hi", 1.2)
    cmp = {r.provider: (r.speakers, r.words, r.speaker_mismatch) for r in SP.compare_stt(words, transcripts).collect()}
    assert cmp == {"nova": (2, 3, True), "speechmatics": (1, 2, True)}


def test_event_at_takes_the_last_event_not_after_the_probe(spark):
    events = spark.createDataFrame([("c", "p", 0, "A", 1.0), ("c", "p", 1, "B", 2.0)],
                                   "clip string, provider string, event_no int, event_type string, t double")
    probes = spark.createDataFrame([("c", "p", 0.5, 1), ("c", "p", 2.0, 2), ("c", "p", 9.0, 3)],
                                   "clip string, provider string, t double, probe_id long")
    got = sorted((r.probe_id, r.event_type) for r in SP.stt_event_at(probes, events).collect())
    assert got == [(1, None), (2, "B"), (3, "B")]
