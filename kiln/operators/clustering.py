"""k-means for several cluster counts and many starts at once.

Every pass over the rows serves all runs whose centres still move: tasks return the size, sum and cost of each cluster.
So there are as many Spark jobs as the slowest run has steps, however many runs there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows among which the starting centres are chosen, and rows that one step compares with a sample.
START_ROWS = 10_000
ROWS_AT_ONCE = 2_000


@dataclass
class Clustering:
    """Centres with the sizes and means of their clusters and the sum of squared distances to the centres."""
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float


def matrices(df: DataFrame, columns: Sequence[str]) -> RDD:
    """The rows of ``df``, which have no nulls, as persisted matrices of a few thousand rows each."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_pydict({"rows": [np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]).tobytes()]})

    numbers = df.select(*[F.col(c).cast("double") for c in columns])
    return numbers.mapInArrow(packed, "rows binary").rdd.map(lambda r: np.frombuffer(r["rows"]).reshape(-1, len(columns))).persist()


def members(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each centre and row of ``x`` 1 if the centre is the row's closest, else 0; and the squared distance to that one."""
    gaps = (centres ** 2).sum(axis=1)[:, None] - 2 * centres @ x.T
    least = gaps.min(axis=0)
    own = gaps == least
    if own.sum() > len(x):  # equally close centres: the first one
        own &= own.cumsum(axis=0) == 1
    return own.astype(float), np.maximum(least + (x ** 2).sum(axis=1), 0)


def cluster_sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A row for each centre: how many rows of ``x`` are closest to it, their sum and their squared distances."""
    own, cost = members(x, centres)
    return np.column_stack([own.sum(axis=1), own @ x, own @ cost])


def starting_centres(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """``k`` rows, each drawn with a chance in proportion to its squared distance to those before it."""
    chosen, gaps = [sample[rng.integers(len(sample))]], np.full(len(sample), np.inf)
    while len(chosen) < k:
        gaps = np.minimum(gaps, ((sample - chosen[-1]) ** 2).sum(axis=1))
        chosen.append(sample[rng.choice(len(sample), p=gaps / gaps.sum() if gaps.any() else None)])
    return np.array(chosen)


def best_clusterings(rows: RDD, sample: np.ndarray, ks: Iterable[int], restarts: int = 10, seed: int = 42,
                     max_steps: int = 100, tol: float = 1e-6) -> dict[int, Clustering]:
    """For each cluster count the clustering with the least inertia of ``restarts`` runs over all ``rows``, started from rows of ``sample``."""
    runs = {(k, r): starting_centres(sample, k, np.random.default_rng([seed, k, r])) for k in ks for r in range(restarts)}
    best: dict[int, Clustering] = {}
    for step in range(1, max_steps + 1):
        centres = list(runs.values())

        def summed(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
            total = np.zeros((sum(map(len, centres)), sample.shape[1] + 2))
            for x in parts:
                total += np.vstack([cluster_sums(x, c) for c in centres])
            yield total

        sums = np.split(rows.mapPartitions(summed).treeReduce(add), np.cumsum([len(c) for c in centres])[:-1])
        moving = {}
        for (run, old), s in zip(runs.items(), sums):
            means = np.where(s[:, :1] > 0, s[:, 1:-1] / np.maximum(s[:, :1], 1), old)
            if step < max_steps and ((means - old) ** 2).sum(axis=1).max() > tol ** 2:
                moving[run] = means
            elif run[0] not in best or s[:, -1].sum() < best[run[0]].inertia:
                best[run[0]] = Clustering(old, s[:, 0], means, float(s[:, -1].sum()))
        runs = moving
        if not runs:
            break
    return best


def silhouettes(rows: RDD, sample: np.ndarray, found: Sequence[Clustering]) -> list[float]:
    """Mean Euclidean silhouette of each clustering over the rows of ``sample``, each compared with all ``rows``.

    One pass serves all clusterings, as the distances are the same for them.
    """
    centres = [c.centres for c in found]

    def summed(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        total = np.zeros((len(sample), sum(map(len, centres))))
        for part in parts:
            for at in range(0, len(part), ROWS_AT_ONCE):
                x = part[at:at + ROWS_AT_ONCE]
                gaps = np.sqrt(np.maximum((sample ** 2).sum(axis=1)[:, None] + (x ** 2).sum(axis=1) - 2 * sample @ x.T, 0))
                total += gaps @ np.vstack([members(x, c)[0] for c in centres]).T
        yield total

    sums = np.split(rows.mapPartitions(summed).treeReduce(add), np.cumsum([len(c) for c in centres])[:-1], axis=1)
    out = []
    for c, total in zip(found, sums):
        own, at = members(sample, c.centres)[0].argmax(axis=0), np.arange(len(sample))
        inner = total[at, own] / np.maximum(c.sizes[own] - 1, 1)
        others = np.where(c.sizes > 0, total / np.maximum(c.sizes, 1), np.inf)
        others[at, own] = np.inf
        outer = others.min(axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            score = (outer - inner) / np.maximum(inner, outer)
        out.append(float(np.where((c.sizes[own] > 1) & np.isfinite(score), score, 0.0).mean()))
    return out
