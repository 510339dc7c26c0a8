"""Rows handed to iterative fits: enough partitions for them, and no term names in their jobs."""

from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.session import training_rows


def test_many_rows_of_one_partition_are_spread(spark):
    rows = training_rows(spark.range(100).coalesce(1), 30)
    assert rows.rdd.getNumPartitions() == 4 and sorted(r.id for r in rows.collect()) == list(range(100))


def test_words_are_cut_once_for_all_sequence_lengths(spark):
    terms = tx.ngrams(tx.vectorizer_tokens("t"), 1, 3)
    assert str(terms).count("regexp_extract_all") == 1
    rows = spark.createDataFrame([(0, "aa bb cc"), (1, "aa"), (2, ""), (3, None)], "i int, t string").select("i", terms.alias("x"))
    assert [r.x for r in rows.orderBy("i").collect()] == [["aa", "bb", "cc", "aa bb", "bb cc", "aa bb cc"], ["aa"], [], None]
    pairs = spark.range(1).select(tx.ngrams(F.array(F.lit("a"), F.lit("b")), 2, 2).alias("x"))
    assert pairs.first().x == ["a b"]
