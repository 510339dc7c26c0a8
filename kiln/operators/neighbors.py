"""Exact k-nearest-neighbour join over boxes of nearby rows.

Rows are dealt to boxes by a tree of median cuts, learnt from a bounded sample, and each box
knows the bounds of its rows. A query first searches the closest boxes that hold k rows; its k-th
distance there rules out every box that lies further away, and only the others are searched too.
Equal points are searched once, and of equal data points only the k with the smallest ids
can be neighbours, so a point that many rows share costs no more than any other.

Null-aware distance (used for imputation) scales the squared differences over the m features
that both rows have by D/m. Boxes hold rows with the same features missing, so the
distance to a box is exact there too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Boxes at most, before they are divided by features that are missing. Larger boxes are searched in several blocks.
MOST_BOXES = 4096
#: Query points that one task compares with a block.
QUERIES_AT_ONCE = 20_000
#: So many fit into a core's cache.
_DISTANCES_AT_ONCE = 250_000


def _matrix(points: pd.Series, width: int) -> np.ndarray:
    return np.array([np.asarray(p, dtype=float) for p in points]).reshape(-1, width)


@dataclass
class Cuts:
    """A complete binary tree: at node i, rows with a larger value than ``cut[i]`` of feature ``axis[i]`` go right."""
    depth: int
    axis: np.ndarray
    cut: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, depth: int) -> Cuts:
        axis, cut = np.zeros(1 << depth, dtype=int), np.full(1 << depth, np.inf)
        parts = {1: np.where(np.isnan(sample), np.inf, sample)}
        for node in range(1, 1 << depth):
            part = parts.pop(node)
            known = np.where(np.isinf(part), np.nan, part)
            if len(part) > 1 and not np.isnan(known).all(axis=0).any():
                axis[node] = np.argmax(np.nanstd(known, axis=0))
                cut[node] = np.nanmedian(known[:, axis[node]])
            right = part[:, axis[node]] > cut[node]
            parts[2 * node], parts[2 * node + 1] = part[~right], part[right]
        return cls(depth, axis, cut)

    def box_of(self, x: np.ndarray) -> np.ndarray:
        """Number of the leaf, with a bit for each missing feature above it."""
        node, rows = np.ones(len(x), dtype=np.int64), np.arange(len(x))
        for _ in range(self.depth):
            node = 2 * node + (np.nan_to_num(x[rows, self.axis[node]], nan=np.inf) > self.cut[node])
        missing = np.isnan(x)
        if missing.any():
            node += (missing @ (1 << np.arange(x.shape[1], dtype=np.int64))) << (self.depth + 1)
        return node


def _pair_distances(q: np.ndarray, x: np.ndarray, manhattan: bool) -> np.ndarray:
    """Distance of every row of ``q`` to every row of ``x``; infinite where no feature is known in both."""
    total, known = np.zeros((len(q), len(x))), np.zeros((len(q), len(x)))
    partial = bool(np.isnan(q).any() or np.isnan(x).any())
    for i in range(q.shape[1]):
        gap = q[:, i, None] - x[None, :, i]
        gap = np.abs(gap) if manhattan else gap * gap
        if partial:
            known += ~np.isnan(gap)
            gap = np.nan_to_num(gap)
        total += gap
    if partial:
        with np.errstate(divide="ignore", invalid="ignore"):
            total = np.where(known > 0, q.shape[1] / known * total, np.inf)
    return total if manhattan else np.sqrt(total)


@dataclass
class Boxes:
    """Bounds and sizes of the boxes, and the blocks that their rows are dealt to."""
    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray

    def distances(self, q: np.ndarray, manhattan: bool) -> np.ndarray:
        """The least distance that a row of each box can have to each query."""
        total, known = np.zeros((len(q), len(self.rows))), np.zeros((len(q), len(self.rows)))
        for i in range(q.shape[1]):
            gap = np.maximum(np.maximum(self.low[None, :, i] - q[:, i, None], q[:, i, None] - self.high[None, :, i]), 0)
            known += ~np.isnan(gap)
            gap = np.nan_to_num(gap)
            total += gap if manhattan else gap * gap
        with np.errstate(divide="ignore", invalid="ignore"):
            total = np.where(known > 0, q.shape[1] / known * total, np.inf)
        return total if manhattan else np.sqrt(total)

    def visits(self, q: np.ndarray, reach: np.ndarray | None, wanted: int, manhattan: bool) -> list[np.ndarray]:
        """Blocks to search for each query: of the closest boxes with ``wanted`` rows or, given the distance
        ``reach`` of the last neighbour found there, of the other boxes within it."""
        out = []
        size = max(1, _DISTANCES_AT_ONCE // len(self.rows))
        for at in range(0, len(q), size):
            gaps = self.distances(q[at:at + size], manhattan)
            order = np.argsort(gaps, axis=1, kind="stable")
            ahead = np.cumsum(self.rows[order], axis=1) - self.rows[order]
            first = np.zeros(gaps.shape, dtype=bool)
            np.put_along_axis(first, order, ahead < wanted, axis=1)
            chosen = first if reach is None else ~first & (gaps <= reach[at:at + size, None] * (1 + 1e-9))
            chosen &= np.isfinite(gaps)
            out += [np.concatenate([np.arange(self.first_block[b], self.first_block[b] + self.blocks[b])
                                    for b in np.flatnonzero(row)] or [np.empty(0, dtype=np.int64)]) for row in chosen]
        return out


def _nearest(q: np.ndarray, x: np.ndarray, reach: np.ndarray, k: int, manhattan: bool):
    """Row numbers of queries and of their k nearest rows within ``reach``, and the distances; ties go to the earlier row."""
    size = max(1, _DISTANCES_AT_ONCE // len(x))
    for at in range(0, len(q), size):
        d = _pair_distances(q[at:at + size], x, manhattan)
        last = reach[at:at + size, None]
        if k < len(x) and np.isinf(last).any():
            last = np.minimum(last, np.partition(d, k - 1, axis=1)[:, k - 1:k])
        i, j = np.nonzero((d <= last) & np.isfinite(d))
        near = d[i, j]
        order = np.lexsort((j, near, i))
        i, j, near = i[order], j[order], near[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        yield at + i[place < k], j[place < k], near[place < k]


def knn_join(queries: DataFrame, data: DataFrame, qid: str, did: str, features: Sequence[str], k: int,
             exclude_self: bool = False, metric: str = "euclidean", null_aware: bool = False,
             carry: str | None = None, rows_per_box: int = 4096) -> DataFrame:
    """The k nearest data rows of every query row: ``qid, did, distance, rank`` (rank 1 nearest).

    Ids are whole numbers. Ties at equal distance go to the smaller data id; fewer than k rows are returned
    when fewer candidates exist. Data rows that repeat an id count each. ``exclude_self`` drops pairs with equal
    ids, which must then be unique. Without ``null_aware``, rows with a null feature have no neighbours and are none.
    ``carry`` names a numeric column of ``data`` to return with each neighbour.
    """
    width, manhattan, wanted = len(features), metric == "manhattan", k + 1 if exclude_self else k
    point = F.array(*[F.col(c).cast("double") for c in features])

    def points(df, *ids):
        out = df.select(*ids, point.alias("_x"))
        out = out if null_aware else out.where(~F.exists("_x", lambda v: v.isNull()))
        return out.withColumn("_at", F.col("_x").cast("string"))

    value = F.col(carry).cast("double") if carry else F.lit(None).cast("double")
    asked = points(queries, F.col(qid).alias("_qid"))
    rows = points(data, F.col(did).cast("long").alias("_did"), value.alias("_v"))
    same = Window.partitionBy("_at").orderBy("_did")
    rows = rows.withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= wanted).select("_did", "_v", "_x").persist()
    n = rows.count()
    depth = math.ceil(math.log2(min(MOST_BOXES, max(1, n / rows_per_box))))
    sample = rows.select("_x").sample(min(1.0, (64 << depth) / max(n, 1)), seed=7).toPandas()["_x"] if depth else []
    cuts = Cuts.learn(_matrix(sample, width), depth)

    @F.pandas_udf("long")
    def box_of(x: pd.Series) -> pd.Series:
        return pd.Series(cuts.box_of(_matrix(x, width)), dtype="int64")

    rows = rows.withColumn("_box", box_of("_x"))
    found = rows.groupBy("_box").agg(F.count("*"), *[f(F.col("_x")[i]) for f in (F.min, F.max) for i in range(width)]).collect()
    table = np.array([[np.nan if v is None else v for v in r[1:]] for r in found], dtype=float).reshape(-1, 1 + 2 * width)
    blocks = np.ceil(table[:, 0] / (4 * rows_per_box)).astype(int)
    boxes = Boxes(table[:, 1:1 + width], table[:, 1 + width:], table[:, 0], np.cumsum(blocks) - blocks, blocks)
    places = queries.sparkSession.createDataFrame(
        [(r[0], int(a), int(b)) for r, a, b in zip(found, boxes.first_block, blocks)], "_box long, _first long, _blocks long")
    rows = rows.join(F.broadcast(places), "_box").select(
        "_did", "_v", "_x", (F.col("_first") + F.expr("pmod(xxhash64(_did), _blocks)")).alias("_block"))

    @F.pandas_udf("array<long>")
    def first_visits(x: pd.Series) -> pd.Series:
        return pd.Series(boxes.visits(_matrix(x, width), None, wanted, manhattan), dtype=object)

    @F.pandas_udf("array<long>")
    def later_visits(x: pd.Series, reach: pd.Series) -> pd.Series:
        return pd.Series(boxes.visits(_matrix(x, width), reach.to_numpy(float), wanted, manhattan), dtype=object)

    def search(q: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        """A row for each query with neighbours in the block: their distances, ids and values, nearest first."""
        parts = []
        if len(q) and len(own):
            own = own.sort_values("_did", kind="stable")
            at, reach, ids, values = q["_at"].to_numpy(), q["_reach"].to_numpy(float), own["_did"].to_numpy(), own["_v"].to_numpy(float)
            for i, j, near in _nearest(_matrix(q["_x"], width), _matrix(own["_x"], width), reach, wanted, manhattan):
                asking, first = np.unique(i, return_index=True)
                if len(i):
                    parts.append(pd.DataFrame({"_at": at[asking], **{name: pd.Series(np.split(column, first[1:]), dtype=object) for name, column in (
                        ("distance", near), ("_did", ids[j]), ("_v", values[j]))}}))
        return pd.concat(parts) if parts else pd.DataFrame({"_at": [], "distance": [], "_did": [], "_v": []}, dtype=object)

    def searched(visits: DataFrame) -> DataFrame:
        """The nearest rows of each query in each block that it visits, none further away than its ``_reach``."""
        load = visits.groupBy("_block").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).alias("_parts"))
        q = visits.join(load, "_block").withColumn("_part", F.expr("pmod(xxhash64(_at), _parts)")).drop("_parts").groupBy("_block", "_part")
        d = rows.join(load, "_block").withColumn("_part", F.explode(F.expr("sequence(0L, _parts - 1)"))).drop("_parts").groupBy("_block", "_part")
        out = q.cogroup(d).applyInPandas(search, "_at string, distance array<double>, _did array<long>, _v array<double>")
        known = F.transform("_v", lambda v: F.nullif(v, F.lit(float("nan"))))
        return out.withColumn("_v", known).select("_at", F.arrays_zip("distance", "_did", "_v").alias("_near"))

    def closest(lists: DataFrame) -> DataFrame:
        near = F.sort_array(F.flatten(F.collect_list("_near")))
        return lists.groupBy("_at").agg(F.slice(near, 1, wanted).alias("_near"))

    distinct = asked.select("_at", "_x").dropDuplicates(["_at"])
    anywhere = F.lit(float("inf")).alias("_reach")
    near = closest(searched(distinct.select("_at", "_x", anywhere, F.explode(first_visits("_x")).alias("_block"))))
    if len(found) > 1:
        near = near.persist()
        reach = F.when(F.size("_near") >= wanted, F.element_at("_near", -1)["distance"]).otherwise(F.lit(float("inf")))
        known = distinct.join(near.select("_at", reach.alias("_reach")), "_at", "left").fillna(float("inf"), ["_reach"])
        later = searched(known.select("_at", "_x", "_reach", F.explode(later_visits("_x", "_reach")).alias("_block")))
        near = closest(near.unionByName(later))
    out = asked.select("_qid", "_at").join(near, "_at")
    others = F.filter("_near", lambda p: p["_did"] != F.col("_qid")) if exclude_self else F.col("_near")
    out = out.select("_qid", F.posexplode(F.slice(others, 1, k)).alias("_i", "_p"))
    return out.select(F.col("_qid").alias(qid), F.col("_p._did").alias(did), "_p.distance", (F.col("_i") + 1).alias("rank"),
                      *([F.col("_p._v").alias(carry)] if carry else []))


def knn_vote(neigh: DataFrame, labels: DataFrame, qid: str, did: str, label: str, k: int,
             weights: str = "uniform") -> DataFrame:
    """Majority (or inverse-distance) vote of the first k neighbours; ties to the smaller label."""
    j = neigh.where(F.col("rank") <= k).join(labels.select(F.col(did), F.col(label).alias("_y")), did)
    if weights == "distance":
        has_zero = F.max(F.when(F.col("distance") == 0, 1).otherwise(0)).over(Window.partitionBy(qid))
        w = F.when(has_zero == 1, F.when(F.col("distance") == 0, 1.0).otherwise(0.0)).otherwise(1.0 / F.col("distance"))
    else:
        w = F.lit(1.0)
    j = j.withColumn("_w", w)
    score = j.groupBy(qid, "_y").agg(F.sum("_w").alias("_s"))
    best = score.groupBy(qid).agg(F.max(F.struct("_s", (-F.col("_y")).alias("_ny"))).alias("_b"))
    return best.select(qid, (-F.col("_b._ny")).alias("prediction"))


def knn_mean(neigh: DataFrame, values: DataFrame, qid: str, did: str, value: str, k: int,
             weights: str = "uniform") -> DataFrame:
    j = neigh.where(F.col("rank") <= k).join(values.select(F.col(did), F.col(value).alias("_y")), did)
    w = F.lit(1.0) if weights == "uniform" else F.when(F.col("distance") == 0, 1e12).otherwise(1.0 / F.col("distance"))
    return j.groupBy(qid).agg((F.sum(w * F.col("_y")) / F.sum(w)).alias("prediction"))
