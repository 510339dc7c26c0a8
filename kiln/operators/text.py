"""Corpus operators: vocabularies, id sequences, n-gram document counts and TF-IDF weights.

Documents are rows with a key and an array of tokens. Per-token work happens after
``posexplode`` and is aggregated with partial aggregates; vocabulary ranks use the
distributed global rank, so no step gathers the corpus or the vocabulary in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.stats import global_rank


def token_occurrences(docs: DataFrame, key: str, tokens: str) -> DataFrame:
    """One row per (document, position, token)."""
    return docs.select(key, F.posexplode(tokens).alias("pos", "token"))


def frequency_vocabulary(docs: DataFrame, key: str, tokens: str, first_id: int = 1) -> DataFrame:
    """Words ranked by falling total count, ties by first use (document key order, then position).

    Returns ``word, id, count`` with ids from ``first_id``.
    """
    occ = token_occurrences(docs, key, tokens)
    agg = occ.groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count"), F.min(F.struct(F.col(key).alias("k"), F.col("pos").alias("p"))).alias("first"))
    ranked = global_rank(agg, [-F.col("count"), F.col("first.k"), F.col("first.p")], "_r")
    return ranked.select("word", (F.col("_r") + first_id - 1).cast("int").alias("id"), F.col("count").cast("long"))


def to_ids(docs: DataFrame, key: str, tokens: str, vocab: DataFrame, oov_id: int | None = 1,
           num_words: int | None = None) -> DataFrame:
    """Each document as its word ids in order; unknown words (and ids >= num_words) map to ``oov_id``
    or are dropped when ``oov_id`` is None. Documents without tokens get an empty list."""
    occ = token_occurrences(docs, key, tokens)
    j = occ.join(vocab.select(F.col("word").alias("token"), "id"), "token", "left")
    idc = F.col("id")
    if num_words is not None:
        idc = F.when(idc < num_words, idc)
    if oov_id is not None:
        idc = F.coalesce(idc, F.lit(oov_id))
    j = j.select(key, "pos", idc.cast("int").alias("id")).where(F.col("id").isNotNull())
    lists = j.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("pos", "id"))).alias("_s"))
    lists = lists.select(key, F.transform("_s", lambda s: s["id"]).alias("ids"))
    out = docs.select(key).join(lists, key, "left")
    return out.select(key, F.coalesce(F.col("ids"), F.array().cast("array<int>")).alias("ids"))


def pad_sequences(ids, maxlen: int, padding: str = "post"):
    """Keep the last ``maxlen`` ids of long sequences; pad short ones with zeros after (or before)."""
    n = F.size(ids)
    cut = F.when(n > maxlen, F.slice(ids, n - maxlen + 1, maxlen)).otherwise(ids)
    zeros = F.array_repeat(F.lit(0), F.greatest(F.lit(maxlen) - F.size(cut), F.lit(0)))
    return F.concat(cut, zeros) if padding == "post" else F.concat(zeros, cut)


def term_counts(docs: DataFrame, key: str, terms: str) -> DataFrame:
    """(document, term, tf) from an array of terms per document."""
    return docs.select(key, F.explode(terms).alias("term")).groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


def ngram_vocabulary(tf: DataFrame, n_docs: int, min_df: int = 5, max_df: float = 0.9,
                     max_features: int | None = 10000) -> DataFrame:
    """Terms with document frequency in [min_df, max_df * n_docs], the max_features most frequent kept."""
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("tf").alias("total_count"))
    return frequent_terms(stats, n_docs, min_df, max_df, max_features)


def term_totals(docs: DataFrame, terms: str) -> DataFrame:
    """``term, doc_freq, total_count`` of documents that are one row each.

    A document's terms are sorted within its row, where the first of equal ones counts for the document. So only terms are grouped,
    not every pair of document and term.
    """
    inorder = docs.select(F.sort_array(terms).alias("_t"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("_t"))
    each = inorder.select(F.explode(F.arrays_zip(F.col("_t").alias("term"), before.alias("before"))).alias("_e")).select("_e.*")
    first = F.count_if(F.col("before").isNull() | (F.col("before") != F.col("term")))
    return each.where(F.col("term").isNotNull()).groupBy("term").agg(first.alias("doc_freq"), F.count(F.lit(1)).alias("total_count"))


def frequent_terms(stats: DataFrame, n_docs: int, min_df: int, max_df: float, max_features: int | None) -> DataFrame:
    """Rows of ``term, doc_freq, total_count`` within the bounds of ``ngram_vocabulary``."""
    stats = stats.where((F.col("doc_freq") >= min_df) & (F.col("doc_freq") <= max_df * n_docs))
    if max_features:
        stats = stats.orderBy(F.col("total_count").desc(), "term").limit(max_features)
    return stats.select("term", F.col("doc_freq").cast("long"), F.col("total_count").cast("long"))


def tfidf(tf: DataFrame, vocab: DataFrame, key: str, n_docs: int, sublinear: bool = False) -> DataFrame:
    """Smoothed idf ln((1+N)/(1+df)) + 1 times tf (or 1 + ln tf), L2-normalised per document.

    The vocabulary is bounded by ``max_features`` and is broadcast.
    """
    j = tf.join(F.broadcast(vocab.select("term", "doc_freq")), "term")
    w = (1 + F.log("tf")) if sublinear else F.col("tf").cast("double")
    raw = w * (F.log((1.0 + n_docs) / (1.0 + F.col("doc_freq"))) + 1.0)
    j = j.select(key, "term", raw.alias("raw"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return j.select(key, "term", (F.col("raw") / norm).alias("weight")).where(F.col("weight") > 0)
