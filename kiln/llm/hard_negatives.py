"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives, but not too close."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from kiln.llm.storage import written
from kiln.session import shuffle_partitions

#: Segments that a vector is cut into, coarse to fine.
_LEVELS = (4, 16)
_AT_ONCE = 2048  # anchors, and rows, whose scores are in memory together


def prepared_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, one row for each ``vec_id``.

    Rows with a null id, label, vector or component, or with an infinite one or NaN, are left out. Of rows that share an id, that with the
    smallest label, then vector, stays.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("bigint").alias("label"), whole.alias("vector"))).alias("v"))
            .select("vec_id", "v.*"))


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level the means and the deviations of the vectors' segments, both times the root of the segment's length.

    So scaled, the product of two vectors' means, plus or minus that of their deviations, encloses their inner product.
    """
    out = []
    for n in _LEVELS:
        parts = np.array_split(vectors, min(n, max(1, vectors.shape[1])), axis=1)
        root = [np.sqrt(p.shape[1]) for p in parts]
        out.append((np.stack([p.sum(axis=1) / max(r, 1) for p, r in zip(parts, root)], axis=1),
                    np.stack([p.std(axis=1) * r if r else p.sum(axis=1) for p, r in zip(parts, root)], axis=1)))
    return out


@dataclass
class Side:
    """Some vectors with their ids, labels and segment summaries."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pd.DataFrame, width: int) -> Side:
        vectors = np.zeros((len(rows), width))
        for i, v in enumerate(rows["vector"]):
            vectors[i, :len(v)] = v
        return cls(rows["vec_id"].to_numpy(np.int64), rows["label"].to_numpy(np.int64), vectors, summaries(vectors))

    def part(self, at: slice) -> Side:
        return Side(self.ids[at], self.labels[at], self.vectors[at], [(m[at], d[at]) for m, d in self.levels])


def scores_between(anchors: Side, rows: Side, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of the ``wanted`` pairs (anchors x rows) that may lie between an anchor's ``low`` and ``high``.

    Segment summaries, coarse ones first, rule out pairs; anchors and rows without a pair left drop out at each level. Returns
    the positions of the anchors and rows left, and their scores, with the smallest integer for pairs ruled out.
    """
    a, r, alive = np.arange(len(anchors.ids)), np.arange(len(rows.ids)), wanted
    for level in range(len(_LEVELS) + 1):
        has_a, has_r = alive.any(axis=1), alive.any(axis=0)
        a, r, alive = a[has_a], r[has_r], alive[np.ix_(has_a, has_r)]
        if level < len(_LEVELS) and alive.size:
            (mean_a, far_a), (mean_r, far_r) = anchors.levels[level], rows.levels[level]
            middle, reach = mean_a[a] @ mean_r[r].T, far_a[a] @ far_r[r].T + 0.5  # scores are integers: the half covers rounding
            alive = alive & (middle + reach >= low[a, None]) & (middle - reach <= high[a, None])
    scores = np.where(alive, anchors.vectors[a] @ rows.vectors[r].T, -np.inf)
    return a, r, np.where(np.isfinite(scores), scores, _NONE).astype(np.int64)


_NONE = -(1 << 50)  # below all scores


class Best:
    """The ``k`` highest scores met so far for each of ``n`` searches, equal ones by smaller id."""

    def __init__(self, n: int, k: int):
        self.scores, self.ids = np.full((n, k), _NONE), np.full((n, k), np.iinfo(np.int64).max)

    def add(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer ``scores`` (searches x rows) of the rows ``ids``, in ascending order, to the searches ``at``."""
        n, k = len(ids), self.scores.shape[1]
        if not scores.size:
            return
        if n > k:
            order = scores * n - np.arange(n)  # all different; equal scores by id
            top = np.argpartition(order, n - k, axis=1)[:, n - k:]
            scores, ids = np.take_along_axis(scores, top, axis=1), ids[top]
        else:
            ids = np.broadcast_to(ids, scores.shape)
        scores, ids = np.hstack([self.scores[at], scores]), np.hstack([self.ids[at], ids])
        order = np.lexsort((ids, -scores), axis=1)[:, :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)

    def rows(self, **keys: np.ndarray) -> pd.DataFrame:
        at, rank = np.nonzero(self.scores > _NONE)
        return pd.DataFrame({k: v[at] for k, v in keys.items()} | {"found_id": self.ids[at, rank], "score": self.scores[at, rank]})


def _sides(batches: Iterator[pd.DataFrame], width: int) -> Iterator[Side]:
    for batch in batches:
        for at in range(0, len(batch), _AT_ONCE):
            yield Side.of(batch.iloc[at:at + _AT_ONCE].sort_values("vec_id"), width)


def _slices(n: int) -> Iterator[slice]:
    return (slice(at, at + _AT_ONCE) for at in range(0, n, _AT_ONCE))


def _positives(vectors: DataFrame, anchors: Side, k: int, width: int) -> DataFrame:
    """The first ``k`` other rows of each anchor's label: ``anchor_id, found_id, score``, a list from each task."""
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = shared.value
        best, none = Best(len(every.ids), k), np.full(_AT_ONCE, np.inf)
        for rows in _sides(batches, width):
            for at in _slices(len(every.ids)):
                some = every.part(at)
                wanted = (some.labels[:, None] == rows.labels) & (some.ids[:, None] != rows.ids)
                a, r, scores = scores_between(some, rows, wanted, best.scores[at, -1], none)
                best.add(at.start + a, rows.ids[r], scores)
        yield best.rows(anchor_id=every.ids)

    return vectors.mapInPandas(search, "anchor_id bigint, found_id bigint, score bigint")


def _negatives(vectors: DataFrame, anchors: Side, positives: pd.DataFrame, k: int, percent: tuple[int, int], width: int) -> DataFrame:
    """The first ``k`` rows of another label within the limits of each positive: ``anchor_id, positive_id, positive_score, found_id, score``."""
    place = positives.groupby("anchor_id").cumcount().to_numpy()
    most = int(place.max()) + 1 if len(place) else 0
    own = np.searchsorted(anchors.ids, positives["anchor_id"].to_numpy(np.int64))
    ids, scores = np.zeros((len(anchors.ids), most), np.int64), np.full((len(anchors.ids), most), -1)  # no score fits a negative one
    ids[own, place], scores[own, place] = positives["found_id"], positives["score"]
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, ids, scores))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every, ids, scores = shared.value
        low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
        low = np.where(scores < 0, np.iinfo(np.int64).max, low)
        best = [Best(len(every.ids), k) for _ in range(most)]
        for rows in _sides(batches, width):
            for at in _slices(len(every.ids)):
                some = every.part(at)
                least = np.min([np.maximum(low[at, j], b.scores[at, -1]) for j, b in enumerate(best)], axis=0)
                a, r, found = scores_between(some, rows, some.labels[:, None] != rows.labels, least, high[at].max(axis=1))
                for j, b in enumerate(best):
                    fits = (found >= low[at, j][a, None]) & (found <= high[at, j][a, None])
                    b.add(at.start + a, rows.ids[r], np.where(fits, found, _NONE))
        for j, b in enumerate(best):
            yield b.rows(anchor_id=every.ids, positive_id=ids[:, j], positive_score=scores[:, j])

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, found_id bigint, score bigint"
    return vectors.mapInPandas(search, schema) if most else vectors.sparkSession.createDataFrame([], schema)


def _first(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, every: int = 100, n_positives: int = 5, n_negatives: int = 10, percent: tuple[int, int] = (30, 90),
                        scale: int = 256, anchors_at_once: int = 20_000) -> DataFrame:
    """Hard negatives of each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, label, embedding``; see ``prepared_vectors`` for rows that take no part. Anchors are the rows whose id is
    divisible by ``every``. A score is the inner product with the anchor, in integers (exact below 2**50); missing components of
    shorter vectors count as 0. An anchor's positives are the ``n_positives`` rows of its label with the highest scores, its negatives for a positive
    the ``n_negatives`` highest of other labels from ``percent[0]`` to ``percent[1]`` per cent of the positive's score. Equal scores go by smaller id.

    All rows are searched for ``anchors_at_once`` anchors at a time, which every task gets; rows stay where they are, so that
    no label or group of copies lands in one task. An anchor without positives or negatives gives no rows.
    """
    spark = rows.sparkSession
    vectors = written(prepared_vectors(rows, scale).repartition(shuffle_partitions(spark), "vec_id"), "vectors")
    spread = vectors.repartition(shuffle_partitions(spark), "vec_id")  # the work grows with the anchors, not with the bytes
    width, n = vectors.agg(F.max(F.size("vector")), F.count_if(F.col("vec_id") % every == 0)).first()
    blocks = -(-n // anchors_at_once)
    parts = []
    for k in range(blocks):
        own = vectors.where((F.col("vec_id") % every == 0) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k)).toPandas()
        anchors = Side.of(own.sort_values("vec_id"), width)
        positives = _first(_positives(spread, anchors, n_positives, width), n_positives, "anchor_id").toPandas()
        found = _first(_negatives(spread, anchors, positives, n_negatives, percent, width), n_negatives, "anchor_id", "positive_id")
        parts.append(written(found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
                                          F.col("score").alias("negative_score")), "negatives"))
    if not parts:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
