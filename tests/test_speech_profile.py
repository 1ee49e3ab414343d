"""The profile of the archive's speech follows changed transcripts."""

from __future__ import annotations

import datetime as dt

from conftest import make_archive, run, segment

from speakline.plans import cue_table
from speakline.plans.speech_profile import PROFILES, plan_profile_refresh, refresh_profiles
from speakline.session import work_dir

MAY, JUNE = dt.datetime(2026, 5, 31, 23, 0), dt.datetime(2026, 6, 1)


def said(text, length=1.0):
    return [(i * length, (i + 1) * length, f" {word}") for i, word in enumerate(text.split())]


def archive(spark, **texts):
    """Made-up recordings 1 to 4: two German ones, one without language, and one that nobody registered."""
    recordings = [(1, "a", 1, "de", None, None, None, MAY), (2, "b", 1, "de", None, None, None, JUNE), (3, "c", 1, None, None, None, None, None)]
    segments = [segment(int(i[1:]) * 10 + len(t), int(i[1:]), int(i[1:]), 0, said(t)) for i, t in texts.items()]
    return make_archive(spark, runs=[run(i, i, "transcribe") for i in range(1, 5)], segments=segments, recordings=recordings)


def test_profiles_follow_the_transcripts(spark):
    base = work_dir(spark, "profile-test")
    places = f"{base}/profiles", f"{base}/state"

    def report(found):
        return {(r.language, r.month): tuple(r)[2:] for r in found.collect()}

    before = archive(spark, r1="Ja ja. Nein.", r2="ja Gut so.", r3="...", r4="nobody registered this.")
    assert report(refresh_profiles(spark, before, *places)) == {
        ("de", dt.date(2026, 5, 1)): (1, 3, 3, 2, 1000, 2000), ("de", dt.date(2026, 6, 1)): (1, 3, 3, 1, 3000, 3000),
        ("de", None): (2, 6, 5, 3, 2000, 3000), (None, None): (1, 1, 1, 1, 1000, 1000),
    }
    after = archive(spark, r1="Ja ja. Nein.", r2="Neu.", r4="nobody registered this.")
    step = plan_profile_refresh(spark, after, *places)
    assert sorted(r.recording_id for r in step.scope.collect()) == [2, 3]
    step.apply()  # and stopped before it is committed
    assert report(refresh_profiles(spark, after, *places)) == {
        ("de", dt.date(2026, 5, 1)): (1, 3, 3, 2, 1000, 2000), ("de", dt.date(2026, 6, 1)): (1, 1, 1, 1, 1000, 1000),
        ("de", None): (2, 4, 4, 3, 1000, 2000),
    }
    assert plan_profile_refresh(spark, after, *places).scope.isEmpty()
    assert cue_table.read_table(spark, places[0], PROFILES).count() == 3
