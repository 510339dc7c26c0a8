"""Voice commands: decode WAV clips, normalise rate and length, spectral features and intent classes."""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import audio as au
from kiln.operators.encoding import fitted_levels
from kiln.operators.metrics import confusion_counts, scores_from_counts
from kiln.operators.rebalance import with_synthetic
from kiln.operators.sampling import stratified_split
from kiln.operators.selection import run_parallel
from kiln.operators.stats import exact_quantiles, literal_rows
from kiln.plans.turbine_models import save_model
from kiln.session import shared_dir
from kiln.sources.audio import read_clip_files
from kiln.sources.tables import read_table


def clips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "speech_clips")


def decoded_clips(spark: SparkSession, base: str) -> DataFrame:
    return au.decode(clips(spark, base).select("clip_id", "action", "object", "wav")).drop("wav")


def clip_decode(spark: SparkSession, base: str) -> DataFrame:
    return decoded_clips(spark, base).select("clip_id", "ok", "sample_rate", "n_samples", "samples")


def good_clips(spark: SparkSession, base: str) -> DataFrame:
    return decoded_clips(spark, base).where("ok")


def clip_durations(spark: SparkSession, base: str) -> DataFrame:
    g = good_clips(spark, base)
    return g.select("clip_id", "sample_rate", "n_samples", (F.col("n_samples") / F.col("sample_rate")).alias("duration_s"))


def clip_length_profile(spark: SparkSession, base: str) -> DataFrame:
    g = good_clips(spark, base)
    agg = g.groupBy("sample_rate").agg(
        F.count(F.lit(1)).alias("clips"), F.count_distinct("n_samples").alias("distinct_lengths"),
        F.min("n_samples").alias("min_length"), F.max("n_samples").alias("max_length"),
        F.max(F.struct("n_samples", (-F.col("clip_id")).alias("neg"))).alias("_m"))
    return agg.select("sample_rate", F.col("clips").cast("long"), F.col("distinct_lengths").cast("long"),
                      "min_length", "max_length", (-F.col("_m.neg")).alias("longest_clip_id"),
                      (F.col("distinct_lengths") == 1).alias("constant"))


def intent_label() -> F.Column:
    return F.concat(F.col("action"), F.col("object"))


def clip_intent_counts(spark: SparkSession, base: str) -> DataFrame:
    c = clips(spark, base)
    total = c.count()
    g = c.groupBy(intent_label().alias("label")).agg(F.count(F.lit(1)).alias("clips"))
    return g.select("label", F.col("clips").cast("long"), (F.col("clips") / F.lit(float(total))).alias("share"))


def clip_resample(spark: SparkSession, base: str, target: int = 16000) -> DataFrame:
    g = good_clips(spark, base)
    out = g.select("clip_id", F.lit(target).alias("sample_rate"),
                   F.when(F.col("sample_rate") == target, F.col("samples"))
                   .otherwise(au.resample_column("samples", "sample_rate", target)).alias("samples"))
    return out.select("clip_id", "sample_rate", F.size("samples").alias("n_samples"), "samples")


def clip_normalize(spark: SparkSession, base: str) -> DataFrame:
    return au.normalize(good_clips(spark, base), "samples").select("clip_id", "normalized")


def clip_trim_silence(spark: SparkSession, base: str, top_db: float = 20.0) -> DataFrame:
    t = au.trim_silence(good_clips(spark, base), "samples", top_db)
    return t.select("clip_id", "trim_start", "trim_end", "trimmed")


def uniform_length_value(lengths: DataFrame, col: str = "n_samples", q: float = 0.94) -> int:
    v = exact_quantiles(lengths, col, [q]).first()
    return au.ceil_int(v["q"]) if v else 0


def clip_uniform_length(spark: SparkSession, base: str, source: DataFrame | None = None,
                        column: str = "samples") -> DataFrame:
    """Cut or zero-pad every signal to ceil of the 0.94 quantile of the decoded clip lengths."""
    g = good_clips(spark, base)
    L = uniform_length_value(g)
    src = source if source is not None else g
    return src.select("clip_id", au.fit_length(column, L).alias("signal"))


def clip_cut(spark: SparkSession, base: str, start_s: float = 0.1, end_s: float = 0.5) -> DataFrame:
    g = good_clips(spark, base)
    return g.select("clip_id", au.cut("samples", "sample_rate", start_s, end_s).alias("cut"))


def clip_spectral_features(spark: SparkSession, base: str, window_ms: float = 20, stride_ms: float = 10,
                           max_freq: float = 8000) -> DataFrame:
    g = good_clips(spark, base)
    s = au.spectral_features(g, "samples", "sample_rate", window_ms, stride_ms, max_freq)
    return s.select("clip_id", "n_bins", "n_frames", "frame_means")


def clip_spectrograms(spark: SparkSession, base: str, window_ms: float = 20, stride_ms: float = 10,
                      max_freq: float = 8000) -> DataFrame:
    """The log spectrogram of each clip, bins by frames, written to a table and read back."""
    s = au.spectral_features(good_clips(spark, base), "samples", "sample_rate", window_ms, stride_ms, max_freq, full=True)
    path = shared_dir(spark, f"spectrograms/{uuid.uuid4().hex}")
    s.select("clip_id", "sample_rate", "n_bins", "n_frames", "spectrogram").write.parquet(path)
    return spark.read.parquet(path)


def clips_of_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Audio for each entry of a manifest (``clip_id, path, speaker_id, action, object``), read from files below ``folder``.

    ``found`` tells whether the file exists and ``ok`` whether it could be decoded, so that missing and damaged files are
    reported and no entry is lost. Each file is decoded once, however many entries name it; a file that none names adds nothing.
    """
    entries = manifest.select("clip_id", "path", "speaker_id", intent_label().alias("label"))
    files = read_clip_files(manifest.sparkSession, folder).join(entries.select(F.col("path").alias("file")).distinct(), "file", "left_semi")
    audio = au.decode(files).drop("wav")
    return entries.join(audio, F.col("path") == F.col("file"), "left").select(
        "clip_id", "speaker_id", "label", F.col("file").isNotNull().alias("found"), F.coalesce("ok", F.lit(False)).alias("ok"),
        "sample_rate", "n_samples", "samples")


def manifest_report(clips: DataFrame) -> DataFrame:
    """How many entries have whole, damaged and missing files."""
    state = F.when(~F.col("found"), "missing").when(~F.col("ok"), "damaged").otherwise("whole")
    return clips.groupBy(state.alias("file")).agg(F.count("*").alias("entries"))


def fixed_signals(clips: DataFrame, target: int = 16000) -> DataFrame:
    """Decodable clips resampled to ``target``, trimmed and cut or padded to one length."""
    g = au.decode(clips.select("clip_id", "action", "object", "wav")).drop("wav").where("ok")
    L = uniform_length_value(g)
    rs = g.select("clip_id", intent_label().alias("intent"), F.lit(target).alias("sample_rate"),
                  F.when(F.col("sample_rate") == target, F.col("samples"))
                  .otherwise(au.resample_column("samples", "sample_rate", target)).alias("samples"))
    t = au.trim_silence(rs, "samples")
    return t.select("clip_id", "intent", "sample_rate", au.fit_length("trimmed", L).alias("signal"))


def prepared_features(fixed: DataFrame, window_ms: float = 20, stride_ms: float = 10, max_freq: float = 8000) -> DataFrame:
    """``clip_id, intent, levels``: band levels over time of signals of one rate and length."""
    return fixed.select("clip_id", "intent", au.band_levels("signal", "sample_rate", window_ms, stride_ms, max_freq).alias("levels"))


def intent_predictions(feats: DataFrame, seed: int = 42, rebalance: bool = False):
    """Fit on four fifths of each intent; the model, its training size, the intents and how often each test intent got which label."""
    levels = fitted_levels(feats, ["intent"])["intent"]
    cols = [f"f{i}" for i in range(len(feats.first()["levels"]))]
    number = F.create_map(*[F.lit(v) for i, name in enumerate(levels) for v in (name, float(i))])
    d = feats.select("clip_id", number[F.col("intent")].alias("label"), *[F.col("levels")[i].alias(c) for i, c in enumerate(cols)])
    split = stratified_split(d, "clip_id", "label", 0.2, seed).persist()
    train = split.where(F.col("split") == "train").drop("split")
    n_train = train.count()
    if rebalance:
        train = with_synthetic(train, "clip_id", "label", cols, 5, seed)
    vector = array_to_vector(F.array(*cols)).alias("features")
    model = RandomForestClassifier(numTrees=200, maxDepth=12, seed=seed).fit(train.select("label", vector))
    tested = model.transform(split.where(F.col("split") == "test").select("label", vector))
    cells = confusion_counts(tested, "label", "prediction", [float(i) for i in range(len(levels))])
    split.unpersist()
    return model, n_train, levels, cells


def speech_intent_classification(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Whole voice-command job: decode, level, describe and classify clips; one row of test scores."""
    model, n_train, levels, cells = intent_predictions(prepared_features(fixed_signals(clips(spark, base))).persist(), seed)
    save_model(spark, model, "speech_intent")
    m = scores_from_counts(cells, [float(i) for i in range(len(levels))])
    row = (n_train, m["n"], len(levels), m["accuracy"], m["macro_f1"], m["weighted_f1"])
    return literal_rows(spark, [row], "n_train bigint, n_test bigint, n_classes int, accuracy double, macro_f1 double, "
                                     "weighted_f1 double")


def command_intent_report(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Test scores of every intent of the voice commands, and the intent it is mistaken for most."""
    fixed = fixed_signals(read_table(spark, base, "command_clips"))
    model, _, levels, cells = intent_predictions(prepared_features(fixed).persist(), seed)
    save_model(spark, model, "command_intent")
    scores = scores_from_counts(cells, [float(i) for i in range(len(levels))])["per_class"]
    rows = []
    for i, name in enumerate(levels):
        wrong = [(-n, levels[int(p)]) for (a, p), n in cells.items() if a == i != p and n]
        s = scores[float(i)]
        rows.append((name, s["support"], s["precision"], s["recall"], s["f1"], min(wrong)[1] if wrong else None))
    return literal_rows(spark, rows, "label string, support bigint, precision double, recall double, f1 double, mistaken_for string")


def speech_feature_comparison(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Test scores for each spectrogram setting, with and without synthetic clips of rare intents."""
    fixed = fixed_signals(clips(spark, base)).persist()  # shared by all settings

    def one(w, s, f):
        feats, rows = prepared_features(fixed, w, s, f).persist(), []
        for rebalanced in (False, True):
            _, _, levels, cells = intent_predictions(feats, seed, rebalanced)
            m = scores_from_counts(cells, [float(i) for i in range(len(levels))])
            rows.append((w, s, f, rebalanced, m["accuracy"], m["macro_f1"]))
        feats.unpersist()
        return rows

    settings = [(w, s, f) for w in (20, 32) for s in (10, 16) for f in (4000, 8000)]
    rows = [r for part in run_parallel([lambda x=x: one(*x) for x in settings], 4) for r in part]
    return literal_rows(spark, rows, "window_ms int, stride_ms int, max_freq int, rebalanced boolean, accuracy double, "
                                     "macro_f1 double")
