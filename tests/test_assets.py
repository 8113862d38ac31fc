"""Recordings, widgets, names and model settings on small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np

from voxframe.operators import assets as A


def test_trim_silence_frames(spark):
    # Made-up clips at 1 kHz, so a frame is 10 samples: sound within silence, silence, a short clip, none.
    clips = [[0] * 30 + [900] * 20 + [0] * 15, [3] * 40, [900] * 7, [], None, [0] * 10 + [-900] + [0] * 12]
    df = spark.createDataFrame([(i, 1000, c) for i, c in enumerate(clips)], "id int, sample_rate int, samples array<int>")
    got = {r.id: r.samples for r in A.trim_silence(df, threshold=500).collect()}
    assert got == {0: [900] * 20, 1: clips[1], 2: clips[2], 3: [], 4: None, 5: [-900] + [0] * 9}


def test_recording_aliases_and_rewrites(spark):
    t0 = dt.datetime(2026, 1, 1)
    later = t0 + dt.timedelta(1)
    recs = spark.createDataFrame(
        [("hi-1", 5, "hi", "p", "m", "v", True, t0, ["say RECORDING_ID: hi-2. or RECORDING_ID: hi-22\nRECORDING_ID: hi-2", None]),
         ("hi-2", 5, "hi", "p", "m", "v", True, later, []), ("hi-22", 5, "hi", "p", "m", None, True, t0, None),
         ("hi-4", 5, "hi", "p", "m", "v", False, t0 - dt.timedelta(1), ["hi-2 RECORDING_ID: hi-2"]),
         ("hi-5", 6, "hi", "p", "m", "v", True, later, ["RECORDING_ID: hi-2"])],
        "recording_id string, organization_id long, transcript string, tts_provider string, tts_model string, "
        "tts_voice_id string, is_active boolean, created_at timestamp, prompts array<string>")
    got = {r.recording_id: (r.canonical_id, r.is_active, r.prompts, r.rewritten) for r in A.dedupe_recordings(recs).collect()}
    assert got == {
        "hi-1": ("hi-1", True, ["say RECORDING_ID: hi-1. or RECORDING_ID: hi-22\nRECORDING_ID: hi-1", None], 2),
        "hi-2": ("hi-1", False, [], 0), "hi-22": ("hi-22", True, None, 0),
        "hi-4": ("hi-4", False, ["hi-2 RECORDING_ID: hi-1"], 1), "hi-5": ("hi-5", True, ["RECORDING_ID: hi-2"], 0)}


def test_name_stats_and_salutations(spark):
    lines = spark.createDataFrame([(1990, "Ada", "F", 90), (1990, "Ada", "F", 90), (1991, "ada ", "M", 10), (1990, "Sam", "M", 50), (1990, "sam", "F", 50),
                                   (1990, "Lu", "M", 7)],
                                  "file_year int, name string, label string, count long")
    stats = {r.name: (r.label, r.samples, r.share, r.confidence) for r in A.name_stats(lines).collect()}
    assert stats["ada"] == ("F", 100, 0.9, 0.36)
    assert stats["sam"][0] == "F" and stats["lu"][3] == 0.0
    contacts = spark.createDataFrame([(" ADA",), ("Sam",), ("Zed",), ("lu",)], "first_name string")
    got = {r.first_name: r.salutation for r in A.add_salutations(contacts, A.name_stats(lines)).collect()}
    assert got == {" ADA": "Ms.", "Sam": "Ms.", "Zed": "Dear", "lu": "Mr."}


def test_effective_models(spark):
    rows = [(1, '{"llm": {"provider": "a", "model": "x", "heat": 0.5}, "tts": {"provider": "b"}}',
             '{"llm": {"heat": null}, "tts": {"provider": "c", "voice": "d"}, "stt": {"provider": "e"}, "realtime": {"model": "f"}, '
             '"is_realtime": true}'), (2, '{"llm": {"provider": "a"}}', None)]
    got = {(r.workflow_id, r.service): (r.settings, r.source, r.is_realtime) for r in A.effective_models(
        spark.createDataFrame(rows, "workflow_id long, user_settings string, overrides string")).collect()}
    assert got == {
        (1, "llm"): ({"provider": "a", "model": "x", "heat": None}, "merged", True),
        (1, "tts"): ({"provider": "c", "voice": "d"}, "workflow", True), (1, "stt"): ({"provider": "e"}, "workflow", True),
        (2, "llm"): ({"provider": "a"}, "owner", False)}


def test_recordings_read_from_files_and_trimmed(spark, tmp_path):
    # A made-up clip: 20 ms of silence, 10 ms of tone, 10 ms of silence at 1 kHz sampling.
    (tmp_path / "greeting.pcm").write_bytes(np.array([0] * 20 + [1200] * 10 + [0] * 10, "<i2").tobytes())
    out = A.trim_silence(A.read_recordings(spark, str(tmp_path), sample_rate=1000)).collect()
    assert [r.samples for r in out] == [[1200] * 10]
