"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from kiln.llm.components import connected_components
from kiln.llm.storage import written
from kiln.session import shuffle_partitions

BITS = 64
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_COUNTED_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set where more
    than half of the shingles' XXH64 values (seed 42) have it. A text of fewer words than
    a shingle is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
        n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _COUNTED_AT_ONCE):
        part = hashes[at:at + _COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) of every row of ``docs``; other columns are not read."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), of("text").alias("fingerprint"))


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``src, dst`` that join all ids whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one ``id`` for each distinct ``fingerprint``. Every fingerprint is copied to
    all anchor points within half the distance. Two fingerprints ``max_bits`` apart meet at the
    anchors halfway between them, and those that meet at an anchor are never further apart,
    so the members of an anchor are linked to its smallest member instead of in pairs. The anchors are
    the covering code of radius 0, all 64-bit words: for two bits an anchor can't have more
    than 65 members, however many near copies a document has.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    if max_bits == 0:
        return prints.select(F.col("id").alias("src"), F.col("id").alias("dst")).where("false")
    flips = F.array(F.lit(0).cast("bigint"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("bigint") for b in range(BITS)))
    tasks = shuffle_partitions(prints.sparkSession)  # the few files of a small table would give as few tasks
    at_anchors = prints.repartition(tasks, "id").select("id", "fingerprint", F.explode(flips).alias("flip")).select(
        "id", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("anchor"))
    met = at_anchors.groupBy("anchor").agg(F.collect_list("id").alias("ids")).where(F.size("ids") > 1)
    return (met.select(F.array_min("ids").alias("dst"), F.explode("ids").alias("src"))
            .where("src != dst").select("src", "dst").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at most ``max_bits`` differing
    bits reach. Equal fingerprints, those of empty texts too, are linked first, so that copies
    cost one row. A row without ``doc_id`` keeps its fingerprint and gets a null component;
    repeated rows come back as often as they went in. An empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")),
                       "distinct-fingerprints")
    merged = connected_components(near_links(distinct, max_bits))
    classes = distinct.join(merged, distinct.id == merged.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.expr("if(doc_id is null, null, component_id)").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    Rows without ``doc_id`` stay. Rows that repeat both id and text count as one.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    surplus = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
