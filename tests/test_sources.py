"""Reading the audio manifest from a folder of files, and probe parsing."""

from __future__ import annotations

import os
import uuid
import wave
from speakline.sources.recordings import scan_recordings


def test_scan_recordings_keys_files_by_relative_path(spark):
    root = os.path.join(spark.conf.get("spark.checkpoint.dir"), f"audio-{uuid.uuid4().hex[:8]}")
    os.makedirs(os.path.join(root, "show", "2026"))
    names = ["show/2026/ep 1.wav", "it's here.wav", "broken.wav"]
    for name in names[:2]:
        with wave.open(os.path.join(root, name), "wb") as w:
            w.setnchannels(1)
            w.setsampwidth(2)
            w.setframerate(16000)
            w.writeframes(b"\x00\x00" * 1600)
    with open(os.path.join(root, names[2]), "wb") as f:
        f.write(b"not audio")  # a corrupt file, made up for the test
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("skip me")
    got = {r["recording_id"]: r["length"] for r in scan_recordings(spark, root).collect()}
    assert set(got) == {"show/2026/ep 1", "it's here", "broken"}
    assert got["broken"] == 9 and got["it's here"] > 3200


def test_speaker_hints(spark):
    import pytest

    from speakline.sources.recordings import resolve_speaker_hints

    rows = [(1, 2, None, None), (2, None, 2, 4), (3, 0, 2, 4), (4, None, 2, None), (5, 2, 1, 3)]
    rec = spark.createDataFrame(rows, "recording_id long, speaker_count int, min_speakers int, max_speakers int")
    got = sorted(tuple(r) for r in resolve_speaker_hints(rec).collect())
    assert got == [
        (1, "exact", 2, None, None, False), (2, "range", None, 2, 4, False), (3, "range", None, 2, 4, False),
        (4, "auto", None, None, None, False), (5, "exact", 2, None, None, True),
    ]
    with pytest.raises(Exception):
        resolve_speaker_hints(rec, strict=True).collect()
