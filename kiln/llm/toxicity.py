"""Toxic documents: a word classifier that mentions of social groups don't sway."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

_LOWER_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Words that name social groups, by kind, with a neutral word last. Within a kind any word can stand for any other.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "catholic", "atheist", "religious"),
    ("black", "white", "asian", "african", "latino", "arab", "european", "american", "local"),
    ("women", "men", "girls", "boys", "transgender", "people"),
    ("woman", "man", "girl", "boy", "person"),
    ("gay", "lesbian", "bisexual", "homosexual", "heterosexual", "straight", "married"),
    ("immigrant", "immigrants", "refugee", "refugees", "foreigner", "foreigners", "citizen"),
    ("disabled", "deaf", "blind", "autistic", "old", "young", "elderly", "adult"),
)


def word_set(text: str | None) -> set[bytes]:
    return set((text or "").encode("utf-8", "surrogatepass").translate(_LOWER_WORDS).split())


def counterfactual(words: set[bytes], step: int, kinds=IDENTITY_TERMS) -> set[bytes]:
    """``words`` with every identity term replaced by the one ``step`` places on in its kind."""
    out = set(words)
    for kind in kinds:
        terms = [t.encode() for t in kind]
        present = [i for i, t in enumerate(terms) if t in words]
        out.difference_update(terms[i] for i in present)
        out.update(terms[(i + step) % len(terms)] for i in present)
    return out


@dataclass
class ToxicityModel:
    """Log-odds by word, for words that a text has at least once."""
    bias: float = 0.0
    weights: dict[bytes, float] = field(default_factory=dict)

    def score(self, text: str | None) -> float:
        logit = self.bias + sum(sorted(self.weights[w] for w in word_set(text) & self.weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))

    def column(self, text: str = "text") -> Column:
        """The score of each row's whole text, 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score(t) for t in texts], dtype="float64")

        return toxicity(text)


def _fit_weights(sets: list[np.ndarray], labels: np.ndarray, swaps: list[tuple[np.ndarray, np.ndarray]], n_words: int,
                 l1: float, fairness: float, steps: int) -> tuple[float, np.ndarray]:
    """Logistic regression by accelerated proximal gradient steps.

    The loss adds ``fairness`` times the mean squared change of the log-odds between a
    text and its counterfactuals, and ``l1`` times the weights' absolute sum.
    """
    def flat(groups):
        rows = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
        return rows, (np.concatenate(groups) if groups else np.empty(0)).astype(np.int64)

    rows, cols = flat(sets)
    gone_rows, gone = flat([a for a, _ in swaps])
    came_rows, came = flat([b for _, b in swaps])
    share = labels.mean()
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)  # both classes weigh the same
    largest = np.mean([len(s) + 1 for s in sets]) + 8 * fairness
    bias, w = 0.0, np.zeros(n_words)
    old_bias, old_w, momentum = bias, w, 1.0
    rate = 4 / largest
    for _ in range(steps):
        next_momentum = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
        pull = (momentum - 1) / next_momentum
        at_bias, at_w = bias + pull * (bias - old_bias), w + pull * (w - old_w)
        logits = at_bias + np.bincount(rows, at_w[cols], len(sets))
        off = cost * (1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels)
        slope = np.bincount(cols, off[rows], n_words)
        if swaps:
            change = np.bincount(gone_rows, at_w[gone], len(swaps)) - np.bincount(came_rows, at_w[came], len(swaps))
            change *= 2 * fairness / len(swaps)
            slope += np.bincount(gone, change[gone_rows], n_words) - np.bincount(came, change[came_rows], n_words)
        old_bias, old_w, momentum = bias, w, next_momentum
        bias = at_bias - rate * off.sum()
        w = at_w - rate * slope
        w = np.sign(w) * np.maximum(np.abs(w) - rate * l1, 0)
    return bias, w


def fit_toxicity(labelled: DataFrame, max_words: int = 4_000, least_documents: int = 3,
                 l1: float = 3e-4, fairness: float = 1.0, steps: int = 600) -> ToxicityModel:
    """Fit a model to rows of ``text, toxic`` (0 or 1; rows with another label are left out).

    The rows' word sets go to the driver, so their number must be bounded; see ``learning_rows``. Features are the ``max_words`` words whose
    presence tells the classes apart best among those in ``least_documents`` texts or more, and all
    identity terms. For every text that names a group, copies name another group of that kind, and score changes
    between them are penalised. Without rows of both classes the model is constant.
    """
    known = labelled.where("toxic in (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    sample = known.persist()
    try:
        totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if len(totals) < 2:
            return ToxicityModel(bias=20.0 if totals.get(1) else -20.0)

        @F.pandas_udf("array<binary>")
        def words_of(texts: pd.Series) -> pd.Series:
            return pd.Series([list(word_set(t)) for t in texts])

        seen = (sample.select("toxic", F.explode(words_of("text")).alias("word")).groupBy("word")
                .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
                .where(F.col("toxic") + F.col("clean") >= least_documents))
        p, q = F.col("toxic") / totals[1], F.col("clean") / totals[0]
        spread = F.sqrt((F.col("toxic") + 1) / totals[1] ** 2 + (F.col("clean") + 1) / totals[0] ** 2)
        best = seen.orderBy(F.desc(F.abs(p - q) / spread), "word").limit(max_words).select("word").collect()
        terms = [t.encode() for kind in IDENTITY_TERMS for t in kind]
        words = list(dict.fromkeys([bytes(r["word"]) for r in best] + terms))
        at = {w: i for i, w in enumerate(words)}

        @F.pandas_udf("struct<present:array<int>, gone:array<array<int>>, came:array<array<int>>>")
        def features(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                own = word_set(text)
                named = any(t in own for t in terms)
                others = [counterfactual(own, step) for step in (-1, 1, 2)] if named else []
                rows.append((sorted(at[w] for w in own & at.keys()), [sorted(at[w] for w in own - o) for o in others],
                             [sorted(at[w] for w in o - own) for o in others]))
            return pd.DataFrame(rows, columns=["present", "gone", "came"])

        rows = sample.select("toxic", features("text").alias("f")).select("toxic", "f.*").collect()
    finally:
        sample.unpersist()
    swaps = [(np.array(g, int), np.array(c, int)) for r in rows for g, c in zip(r["gone"], r["came"])]
    bias, weights = _fit_weights([np.array(r["present"], int) for r in rows], np.array([r["toxic"] for r in rows]), swaps,
                                 len(words), l1, fairness, steps)
    return ToxicityModel(float(bias), {w: float(v) for w, v in zip(words, weights) if v})


def learning_rows(docs: DataFrame, labels: DataFrame, max_documents: int = 20_000) -> DataFrame:
    """Texts with their label: ``max_documents`` labelled ids, those with the smallest hash.

    A third of the ids is held out for testing and never used. Only the chosen ids, a table of bounded size, are sent to all executors.
    """
    known = labels.where("toxic in (0, 1)").where(~is_held_out("doc_id")).select("doc_id", "toxic")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_documents)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def is_held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; an empty or null text scores by the model's bias."""
    return docs.select("doc_id", F.coalesce(is_held_out("doc_id"), F.lit(False)).alias("held_out"), model.column("text").alias("score")
                       ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    return docs.where(model.column("text") < threshold)
