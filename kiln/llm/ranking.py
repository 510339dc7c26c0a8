"""The best documents for each of many short texts, by term weights, with range-maximum tables over posting lists."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from kiln.llm.decontamination import normalised_words
from kiln.llm.storage import written

#: Postings in one index in a task's memory; the tables take about 70 bytes for each.
_POSTINGS = 1_000_000
#: Intervals of up to so many documents are scored whole.
_WHOLE = 128
_SPLIT_AT_ONCE = 32


def impact(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What an occurrence count adds to a document's score, before the term's weight."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def weight(n_docs: int, df: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


class Postings:
    """Posting lists of some documents, one behind the other, with a sparse table of where the highest impacts are.

    ``counts`` has a row for each document and term: ``doc`` (place of the document), ``term`` and ``impact``.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impacts: np.ndarray, n_docs: int):
        order = np.lexsort((doc, term))
        self.n_docs, self.doc, self.impact = n_docs, doc[order], impacts[order]
        self.place = term[order].astype(np.int64) * n_docs + self.doc
        self.tops = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.bincount(term).max(initial=1)) if len(term) else 1
        for k in range(1, longest.bit_length()):
            left, right = self.tops[-1][:-(1 << k - 1)], self.tops[-1][1 << k - 1:]
            self.tops.append(np.where(self.impact[left] >= self.impact[right], left, right))

    def between(self, terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each term's postings of the documents ``start`` to ``end`` (excluded) begin and end, for intervals x terms."""
        base = terms * self.n_docs
        return np.searchsorted(self.place, base + start[:, None]), np.searchsorted(self.place, base + end[:, None])

    def highest(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The posting with the highest impact in each non-empty range."""
        level = np.frexp((end - begin).astype(float))[1] - 1
        out = np.empty(len(begin), np.int32)
        for k in np.unique(level):
            at = level == k
            left, right = self.tops[k][begin[at]], self.tops[k][end[at] - (1 << int(k))]
            out[at] = np.where(self.impact[left] >= self.impact[right], left, right)
        return out

    def bounds(self, terms: np.ndarray, weights: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval: a score that no document in it exceeds, and the document with the highest weighted impact."""
        begin, stop = self.between(terms, start, end)
        interval, term = np.nonzero(begin < stop)
        top = self.highest(begin[interval, term], stop[interval, term])
        parts = np.zeros(begin.shape, np.int64)
        parts[interval, term] = self.impact[top] * weights[term]
        docs = np.zeros(begin.shape, np.int64)
        docs[interval, term] = self.doc[top]
        return parts.sum(axis=1), np.take_along_axis(docs, parts.argmax(axis=1)[:, None], axis=1)[:, 0]

    def scores(self, terms: np.ndarray, weights: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of separate intervals with a score above 0, and their exact scores."""
        begin, stop = self.between(terms, start, end)
        size = (stop - begin).ravel()
        at = np.repeat(begin.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
        points = self.impact[at] * np.repeat(np.broadcast_to(weights, begin.shape).ravel(), size)
        docs, own = np.unique(self.doc[at], return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, own, points)
        return docs[sums > 0], sums[sums > 0]


def search(postings: Postings, ids: np.ndarray, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids and scores of up to ``k`` documents) after the documents of ``postings``.

    Intervals of documents are taken by their bounds, the highest first. The document with the highest impact is scored and splits its
    interval in two; intervals whose bound is below the ``k``-th best score are left out.
    """
    start, end = np.array([0]), np.array([postings.n_docs])
    bound, middle = postings.bounds(terms, weights, start, end)
    while True:
        least = best[1][k - 1] if len(best[1]) == k else 1  # equal scores count: the smaller id wins
        open_ = np.flatnonzero(bound >= least)
        if not len(open_):
            return best
        start, end, bound, middle = start[open_], end[open_], bound[open_], middle[open_]
        order = np.argsort(-bound, kind="stable")
        now, later = order[:_SPLIT_AT_ONCE], order[_SPLIT_AT_ONCE:]
        whole = end[now] - start[now] <= _WHOLE
        a, b = np.where(whole, start[now], middle[now]), np.where(whole, end[now], middle[now] + 1)
        docs, scores = postings.scores(terms, weights, a, b)
        found, scores = np.concatenate([best[0], ids[docs]]), np.concatenate([best[1], scores])
        top = np.lexsort((found, -scores))[:k]
        best = found[top], scores[top]
        split = now[~whole]
        new_start, new_end = np.concatenate([start[split], middle[split] + 1]), np.concatenate([middle[split], end[split]])
        some = new_start < new_end
        new_start, new_end = new_start[some], new_end[some]
        new_bound, new_middle = postings.bounds(terms, weights, new_start, new_end)
        start, end = np.concatenate([start[later], new_start]), np.concatenate([end[later], new_end])
        bound, middle = np.concatenate([bound[later], new_bound]), np.concatenate([middle[later], new_middle])


def _term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id, n`` (terms with repeats) and, for terms of the vocabulary, ``terms`` (places in it) and ``tfs`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = {w: k for k, w in enumerate(shared.value)}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = normalised_words(text)
                known = np.fromiter(map(places.get, words, [-1] * len(words)), np.int32, len(words))
                terms, tfs = np.unique(known[known >= 0], return_counts=True)
                rows.append((len(words), terms, tfs.astype(np.int32)))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n", "terms", "tfs"])], axis=1)

    own = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return own.mapInPandas(count, "doc_id bigint, n bigint, terms array<int>, tfs array<int>")


def _indexes(batches: Iterator[pd.DataFrame], n_docs: int, n_terms: int) -> Iterator[tuple[Postings, np.ndarray]]:
    """Indexes of about a million postings with the ids of their documents.

    Documents are ordered by their most frequent term, so that those of one language lie together, then by length.
    """
    def index() -> tuple[Postings, np.ndarray]:
        rows = pd.concat(waiting)
        main = [t[c.argmax()] for t, c in zip(rows["terms"], rows["tfs"])]
        rows = rows.iloc[np.lexsort((rows["n"], main))]
        doc = np.repeat(np.arange(len(rows)), rows["terms"].map(len))
        m = 50 + 50 * rows["n"].to_numpy(np.int64) * n_docs // n_terms
        return Postings(doc, np.concatenate(list(rows["terms"])), impact(np.concatenate(list(rows["tfs"])).astype(np.int64), m[doc]), len(rows)), rows["doc_id"].to_numpy(np.int64)

    waiting, size = [], 0
    for batch in batches:
        batch = batch[batch["terms"].map(len) > 0]
        for at in range(0, len(batch), 1000):
            waiting.append(batch.iloc[at:at + 1000])
            size += int(waiting[-1]["terms"].map(len).sum())
            if size >= _POSTINGS:
                yield index()
                waiting, size = [], 0
    if waiting:
        yield index()


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, items_at_once: int = 5000) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) for each item (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case. A term's weight falls with the number of
    documents that hold it; occurrences add less the more there are and the longer the document is. All is integer arithmetic, so
    that results don't depend on the order of sums. Equal scores go by smaller ``doc_id``; documents without a common term aren't ranked.

    Each task indexes its own documents and gives its best ones for every item. Items are searched ``items_at_once`` at a
    time. Rows without ``doc_id`` or ``item_id`` take no part; texts that share an ``item_id`` are one item; documents with the
    same ``doc_id`` are ranked each. Null texts have no terms.
    """
    spark = docs.sparkSession
    kept = items.where("item_id is not null").select("item_id", "text")
    blocks = -(-kept.count() // items_at_once)
    out = spark.createDataFrame([], f"item_id {kept.schema['item_id'].dataType.simpleString()}, rank int, doc_id bigint, score bigint")
    for b in range(blocks):
        texts: dict = {}
        for r in kept.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toLocalIterator():
            texts.setdefault(r["item_id"], set()).update(normalised_words(r["text"]))
        vocabulary = sorted(set().union(*texts.values()))
        if not vocabulary:
            continue
        counted = written(_term_counts(docs, vocabulary), "term-counts")
        n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        df = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each term of the items at most
        places = {w: i for i, w in enumerate(vocabulary)}
        wanted = []
        for own in texts.values():
            terms = np.array(sorted(places[w] for w in own if places[w] in df), np.int64)
            wanted.append((terms, np.array([weight(n_docs, df[t]) for t in terms.tolist()], np.int64)))
        shared = spark.sparkContext.broadcast((wanted, n_docs, n_terms))

        def best_of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            wanted, n_docs, n_terms = shared.value
            best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)
            for postings, ids in _indexes(batches, n_docs, n_terms):
                best = [search(postings, ids, *item, own, k) if len(item[0]) else own for item, own in zip(wanted, best)]
            for i, (ids, scores) in enumerate(best):
                yield pd.DataFrame({"item": i, "doc_id": ids, "score": scores})

        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = (counted.mapInPandas(best_of_task, "item int, doc_id bigint, score bigint")
                  .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        names = spark.createDataFrame(list(enumerate(texts)), f"item int, item_id {kept.schema['item_id'].dataType.simpleString()}")
        out = out.unionByName(written(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return out
