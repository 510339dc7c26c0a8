"""Benchmark passages in documents, found with a suffix automaton of the benchmark items."""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from kiln.llm.storage import free_name, written
from kiln.llm.workers import kept

#: A-Z become a-z, other ASCII characters but letters and digits become spaces.
_NORMALISED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of item text in one automaton; a larger benchmark is searched block by block.
BLOCK_BYTES = 4_000_000

FOUND = "struct<n_words:int, spans:array<struct<start:int, end:int>>, items:array<string>>"


def normalised_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMALISED).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of benchmark items.

    A state stands for the word sequences that end at the same places of the items. Streaming
    a document through it gives, at each word, the longest sequence ending there that some item
    contains. ``window`` words in a row count as a passage; an item of fewer words counts whole.
    """

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        self.window = window
        self.word_ids: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in normalised_words(text)])
                 for item, text in items]
        texts = [(item, words) for item, words in texts if words]
        for _, words in texts:
            last = 0
            for w in words:
                last = self._append(last, w)
        #: By state and passage length: the items that hold the passage.
        self.passages: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in texts:
            n, state = min(window, len(words)), 0
            for at, w in enumerate(words, 1):
                state = self.step[state][w]
                if at >= n:
                    self.passages[self._holding(state, n)][n].add(item)
        self.shortest = min((min(window, len(words)) for _, words in texts), default=0)

    def _append(self, last: int, word: int) -> int:
        step, link, length = self.step, self.link, self.length
        known = step[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        if known is None:
            new = self._state({}, 0, length[last] + 1)
            at = last
            while at >= 0 and word not in step[at]:
                step[at][word] = new
                at = link[at]
            if at >= 0:
                link[new] = self._split(at, word)
            return new
        return self._split(last, word)

    def _split(self, at: int, word: int) -> int:
        """The state of the sequence of ``at`` and ``word``, taken out of a state of longer ones if need be."""
        old = self.step[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        part = self._state(dict(self.step[old]), self.link[old], self.length[at] + 1)
        self.link[old] = part
        while at >= 0 and self.step[at].get(word) == old:
            self.step[at][word] = part
            at = self.link[at]
        return part

    def _state(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.step) - 1

    def _holding(self, state: int, n: int) -> int:
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    @cached_property
    def ending(self) -> list[int]:
        """For each state, the nearest one on its suffix path, itself included, that ends a passage; else 0."""
        near = [0] * len(self.step)
        for s in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            near[s] = s if s in self.passages else near[self.link[s]]
        return near

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, spans of words inside passages (end excluded, merged), and the items."""
        words = normalised_words(text)
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return len(words), spans, items
        ids = np.fromiter(map(self.word_ids.get, words, [-1] * len(words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:  # no passage has a word that no item has
                self._stream(ids[start:end].tolist(), start, spans, items)
        return len(words), spans, items

    def _stream(self, ids: list[int], offset: int, spans: list[tuple[int, int]], items: set[str]) -> None:
        step, link, length, ending = self.step, self.link, self.length, self.ending
        state = matched = 0
        for at, w in enumerate(ids, offset + 1):
            while state and w not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state].get(w, 0)
            matched = matched + 1 if state else 0
            end_state, longest = ending[state], 0
            while end_state:
                for n, having in self.passages[end_state].items():
                    if n <= matched:
                        longest = max(longest, n)
                        items |= having
                end_state = ending[link[end_state]]
            if longest:
                start = at - longest
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, at))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _search_block(items: Broadcast, window: int):
    """A column function that adds what one block of items finds to what earlier blocks found."""
    block = uuid.uuid4().hex

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        automaton, rows = kept(block, lambda: ItemAutomaton(items.value, window)), []
        for text, spans, names in zip(texts, before["spans"], before["items"]):
            n, new_spans, new_items = automaton.search(text)
            if len(names):
                new_spans = _merged(new_spans + [(s["start"], s["end"]) for s in spans])
                new_items = new_items.union(names)
            rows.append((n, [{"start": s, "end": e} for s, e in new_spans], sorted(new_items)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return found


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, found: str = "found",
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``found``: ``n_words``, ``spans`` of words in passages, and ``items``.

    A passage is ``window`` consecutive words of a benchmark item (``item_id, text``), or a whole shorter
    item. Items are searched in blocks of about ``block_bytes``, so that neither the driver nor a task ever holds
    more than one block; between blocks the documents are written to the shared folder. Null texts
    have no words; items without words or ``item_id`` match nothing.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    none = F.from_json(F.lit('{"n_words": 0, "spans": [], "items": []}'), FOUND)
    out = docs.withColumn(found, none)
    for k in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toLocalIterator()]
        if k:
            out = written(out, "searched")
        out = out.withColumn(found, _search_block(spark.sparkContext.broadcast(block), window)("text", found))
    return out


def words_in_passages(found: str = "found") -> Column:
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(found: str = "found", coverage_percent: int = 5) -> Column:
    """Whether passages cover at least ``coverage_percent`` of the document's words."""
    hit = words_in_passages(found)
    return (hit > 0) & (100 * hit >= coverage_percent * F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, coverage_percent: int = 5) -> DataFrame:
    """``docs`` without the documents that benchmark passages cover to ``coverage_percent`` or more; the rest is unchanged."""
    name = free_name(docs, "passages")
    return find_passages(docs, benchmark, window, name).where(~is_contaminated(name, coverage_percent)).select(*docs.columns)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of its normalised words (end excluded); all characters outside them stay."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMALISED))]
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(raw[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13, span_words: int = 50, coverage_percent: int = 5) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``; no document is dropped.

    A span of passages is cut if it has at least ``span_words`` words. All spans of a document are cut if together they cover
    ``coverage_percent`` of its words or more. Other texts are unchanged.
    """
    @F.pandas_udf("string")
    def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, [(s["start"], s["end"]) for s in cut]) if len(cut) else t for t, cut in zip(texts, spans)], dtype=object)

    name = free_name(docs, "passages")
    spans = F.col(f"{name}.spans")
    cut = F.when(is_contaminated(name, coverage_percent), spans).otherwise(F.filter(spans, lambda s: s["end"] - s["start"] >= span_words))
    return find_passages(docs, benchmark, window, name).withColumn("text", without_spans("text", cut)).select(*docs.columns)
