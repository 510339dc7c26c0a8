import io
import wave

import numpy as np
import pandas as pd
from kiln.plans.speech import clips_of_manifest, manifest_report


def _wav(samples, rate=16000):
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(1)
        w.setsampwidth(2)
        w.setframerate(rate)
        w.writeframes(np.asarray(samples, dtype="<i2").tobytes())
    return buf.getvalue()


def test_clip_queries_on_table(spark, small):
    from kiln.plans import speech
    lens = {r.clip_id: r.n_samples for r in speech.clip_durations(spark, small).collect()}
    uni = speech.clip_uniform_length(spark, small).collect()
    assert len({len(r.signal) for r in uni}) == 1
    dec = {r.clip_id: r for r in speech.clip_decode(spark, small).collect()}
    assert all(dec[c].n_samples == n for c, n in lens.items())


def test_clips_of_a_manifest(spark, tmp_path):
    # Made-up clips; one file is cut inside its header.
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "x.wav").write_bytes(_wav([1, 2, 3]))
    (tmp_path / "cut.wav").write_bytes(_wav([1, 2, 3])[:30])
    (tmp_path / "unnamed.wav").write_bytes(_wav([4]))
    rows = [(1, "a b/x.wav"), (2, "a b/x.wav"), (3, "cut.wav"), (4, "none.wav"), (5, None), (6, "x.wav")]
    manifest = spark.createDataFrame([(i, p, "s", "go", "none") for i, p in rows], "clip_id bigint, path string, speaker_id string, action string, object string")
    clips = clips_of_manifest(manifest, str(tmp_path))
    got = {r["clip_id"]: (r["found"], r["ok"], r["sample_rate"], r["samples"]) for r in clips.collect()}
    whole, missing = (True, True, 16000, [1.0, 2.0, 3.0]), (False, False, None, None)
    assert got == {1: whole, 2: whole, 3: (True, False, None, None), 4: missing, 5: missing, 6: missing}
    assert {r["file"]: r["entries"] for r in manifest_report(clips).collect()} == {"whole": 2, "damaged": 1, "missing": 3}
