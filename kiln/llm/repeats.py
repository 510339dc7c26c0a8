"""Long word sequences that repeat across documents, found by recompression.

Every document's words are named, then rounds name runs of equal symbols and pairs of neighbours. Names are hashes
of what they stand for, so all tasks name alike without a shared table, and equal passages get equal symbols except
near their ends. Each window of words is filed under one symbol that its own words fix. Only passages whose symbol
occurs in several documents are compared, first whole, then window by window where they differ.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from kiln.llm.storage import written
from kiln.llm.tokens import sliced

_ROUNDS = 3
#: Words on each side of a symbol that count to its key, so that common short phrases don't meet.
_AROUND = 8
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_NAMES = np.random.default_rng(1).integers(1, 2**63, 256, np.uint64)
_BASE, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class _Ranges:
    """Hashes of any ranges of a sequence, from running sums of its items times powers of a base."""
    _powers = np.ones(1, np.uint64)
    _backs = np.ones(1, np.uint64)

    def __init__(self, items: np.ndarray):
        n = len(items) + 1
        if len(_Ranges._powers) < n:
            size = max(n, 1 << 20)
            _Ranges._powers = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, _BASE))))
            _Ranges._backs = np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(size, _BACK))))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(items * self._powers[:n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self._backs[start] + (end - start).astype(np.uint64))


class Words:
    """Word hashes of some documents in one row, and where each document begins."""

    def __init__(self, texts: list[str | None]):
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(parts), np.uint8)
        inside = np.concatenate(([False], ~_WHITE[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
        self.first = np.searchsorted(starts, offsets)  # by document, and the end
        self.hashes = _Ranges(_BYTE_NAMES[data])(starts, ends)
        self.document = np.repeat(np.arange(len(texts)), np.diff(self.first))


def _recompressed(words: Words) -> tuple[np.ndarray, ...]:
    """First and last word (excluded) of all symbols, and of the words that fix each of them."""
    doc, names = words.document, words.hashes
    start = np.arange(len(names))
    end, low, high = start + 1, start, start + 1
    before, after = words.first[:-1][doc] - 1, words.first[1:][doc] + 1  # just outside the document
    for k in range(_ROUNDS):
        # Runs: equal neighbours become one symbol; both neighbours of a symbol decide where its run ends.
        own = doc[start]
        heads = np.flatnonzero(np.concatenate(([True], (names[1:] != names[:-1]) | (own[1:] != own[:-1]))))
        tails = np.concatenate((heads[1:], [len(names)])) - 1
        length = (tails - heads + 1).astype(np.uint64)
        new_low = np.where(own[heads - 1] == own[heads], low[heads - 1], before[start[heads]])
        new_high = np.where(own[(tails + 1) % len(own)] == own[tails], high[(tails + 1) % len(own)], after[start[heads]])
        new_low[0], new_high[-1] = before[0], after[-1]
        names = np.where(length > 1, _mixed(names[heads] + length * _BASE), names[heads])
        start, end, low, high, own = start[heads], end[tails], new_low, new_high, own[heads]
        # Pairs: a bit of its name makes a symbol a left or a right one; a left one joins a right one behind it.
        left = (_mixed(names + np.uint64(k + 1)) & np.uint64(1)).astype(bool)
        near = own[1:] == own[:-1]
        joins = np.concatenate((left[:-1] & ~left[1:] & near, [False]))
        joined = np.concatenate(([False], joins[:-1]))
        next_high = np.concatenate((np.where(near, high[1:], after[start[:-1]]), after[-1:]))
        last_low = np.concatenate((before[:1], np.where(near, low[:-1], before[start[1:]])))
        follower = np.concatenate((names[1:], names[-1:]))
        names = np.where(joins, _mixed(names * _BASE + follower), names)
        high = np.where(left, next_high, high)
        low = np.where(left, low, last_low)
        end = np.where(joins, np.concatenate((end[1:], end[-1:])), end)
        kept = ~joined
        names, start, end, low, high = names[kept], start[kept], end[kept], low[kept], high[kept]
    return start, end, low, high


def _lowest(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last + 1]`` for many ranges that aren't empty."""
    level = np.log2(last - first + 1).astype(np.int64)
    table, out = values, np.empty(len(first), np.uint64)
    for k in range(int(level.max(initial=0)) + 1):
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(table[first[own]], table[last[own] - (1 << k) + 1])
        table = np.minimum(table, np.concatenate((table[1 << k:], table[-1:].repeat(min(1 << k, len(table))))))
    return out


def filed_passages(texts: list[str | None], window: int) -> pd.DataFrame:
    """All windows of the texts, in passages of consecutive ones filed under the same symbol.

    Columns: ``document`` (place in ``texts``), ``key``, ``content`` (hash of all words), ``at`` (first word) and
    ``n`` (windows). Equal windows have equal keys wherever they stand.
    """
    words = Words(texts)
    n = len(words.hashes)
    windows = np.flatnonzero(words.document[:max(0, n - window + 1)] == words.document[window - 1:]) if n >= window else np.empty(0, int)
    if not len(windows):
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("document", "key", "content", "at", "n")})
    ranges = _Ranges(words.hashes)
    start, end, low, high = _recompressed(words)
    around = min(_AROUND, window // 4)
    low, high = np.minimum(low, start - around), np.maximum(high, end + around)
    keys = ranges(np.clip(low, 0, n), np.clip(high, 0, n))
    first = np.searchsorted(low, windows)
    last = np.searchsorted(high, windows + window, "right") - 1
    filed = np.empty(len(windows), np.uint64)
    has = first <= last
    filed[has] = _lowest(keys, first[has], last[has])
    # Long runs leave no symbol inside some windows; their words in groups of a third of a window serve instead.
    size = max(1, window // 3)
    bare = np.flatnonzero(~has)
    if len(bare):
        groups = ranges(np.arange(n - size + 1), np.arange(size, n + 1)) ^ _BASE
        filed[bare] = _lowest(groups, windows[bare], windows[bare] + window - size)
    new = np.concatenate(([True], (filed[1:] != filed[:-1]) | (np.diff(windows) != 1) | np.diff(words.document[windows]).astype(bool)))
    heads = np.flatnonzero(new)
    counts = np.diff(np.append(heads, len(windows)))
    at, doc = windows[heads], words.document[windows[heads]]
    return pd.DataFrame({"document": doc, "key": filed[heads].view(np.int64), "content": ranges(at, at + counts + window - 1).view(np.int64),
                         "at": at - words.first[doc], "n": counts})


def repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Where documents repeat ``window`` or more consecutive words of a document with a smaller ``doc_id``.

    Returns ``doc_id, at, n``: ``n`` words from word ``at`` (0 is the first), all of them in such windows; rows may overlap.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, done = batch["doc_id"].to_numpy(), 0
            for texts in sliced(batch["text"]):
                found = filed_passages(texts, window)
                found.insert(0, "doc_id", ids[done + found.pop("document").to_numpy(np.int64)])
                done += len(texts)
                yield found

    passage = "doc_id bigint, key bigint, content bigint, at int, n int"
    passages = docs.mapInPandas(file, passage)
    common = passages.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("key")
    shared = written(passages.join(common, "key"), "shared-passages")
    firsts = shared.groupBy("key", "content").agg(F.min("doc_id").alias("first"))
    known = shared.join(firsts, ["key", "content"])
    whole = known.where("doc_id > first").select("doc_id", "at", (F.col("n") + window - 1).alias("n"))
    unlike = firsts.groupBy("key").agg(F.count("*").alias("contents")).where("contents > 1").select("key")
    compared = (known.where("doc_id = first").join(unlike, "key").groupBy("doc_id")
                .agg(F.collect_set(F.struct("key", "at", "n")).alias("passages")))

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, asked, done = batch["doc_id"].to_numpy(), batch["passages"], 0
            for texts in sliced(batch["text"]):
                words = Words(texts)
                rows = [(i, p["key"], p["at"], p["n"]) for i in range(len(texts)) for p in asked.iloc[done + i]
                        if p["at"] + p["n"] + window - 1 <= words.first[i + 1] - words.first[i]]
                if rows:
                    doc, key, at, n = (np.array(c, np.int64) for c in zip(*rows))
                    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    start = np.repeat(words.first[doc] + at, n) + within
                    yield pd.DataFrame({"doc_id": np.repeat(ids[done + doc], n), "key": np.repeat(key, n), "at": np.repeat(at, n) + within,
                                        "content": _Ranges(words.hashes)(start, start + window).view(np.int64)})
                done += len(texts)

    single = written(docs.join(compared, "doc_id").mapInPandas(windows, "doc_id bigint, key bigint, at int, content bigint"), "compared-windows")
    earliest = single.groupBy("key", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    parts = (single.join(earliest.select("key", "content", "first"), ["key", "content"]).where("doc_id > first")
             .select("doc_id", "at", F.lit(window).alias("n")))
    return whole.unionByName(parts)


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` of every document: its words less those that repeat an earlier document.

    Words are runs without ASCII white space. A word goes if some window of ``window`` words around it also stands in a document
    with a smaller ``doc_id``. ``kept`` has the other words with one space between them. Null texts have no
    words. Rows without ``doc_id`` stay whole, and rows with the same ``doc_id`` count as one document.
    """
    marks = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_set(F.struct("at", "n")).alias("marks"))

    @F.pandas_udf("struct<n_words:bigint, n_removed:bigint, kept:string>")
    def cut(texts: pd.Series, marked: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marks in zip(texts, marked):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n = len(words)
            if marks is not None and len(marks):
                change = np.zeros(n + 1, np.int64)
                for m in marks:
                    change[min(n, m["at"])] += 1
                    change[min(n, m["at"] + m["n"])] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            rows.append((n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    own = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(marks, "doc_id", "left")
    return own.select("doc_id", cut("text", "marks").alias("c")).select("doc_id", "c.*")
