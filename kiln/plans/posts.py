"""Annotated toxic posts: cleaning, class names, word ids and padded sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.operators import text as corpus
from kiln.sources.tables import read_table

# Class codes of the annotated posts and their names.
CLASS_NAMES = {0: "hate speech", 1: "offensive language", 2: "neither"}


def posts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "toxic_posts")


def class_name(code) -> F.Column:
    """Class code to its name; unknown codes pass through as decimal text."""
    lookup = F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))])
    c = F.col(code) if isinstance(code, str) else code
    return F.coalesce(F.try_element_at(lookup, c), c.cast("string"))


def post_class_names(spark: SparkSession, base: str) -> DataFrame:
    return posts(spark, base).select("post_id", "label_class", class_name("label_class").alias("class_name"))


def post_clean_text(spark: SparkSession, base: str) -> DataFrame:
    return posts(spark, base).select("post_id", tx.clean_post("post_text").alias("clean_text"))


def post_words(df: DataFrame) -> DataFrame:
    return df.select("post_id", tx.space_tokens(tx.clean_post("post_text")).alias("words"))


def post_vocabulary(spark: SparkSession, base: str, fit: DataFrame | None = None) -> DataFrame:
    """word, id, count: id 1 is reserved for unknown words, others from 2 by falling count, ties by first use."""
    src = fit if fit is not None else posts(spark, base)
    return corpus.frequency_vocabulary(post_words(src), "post_id", "words", first_id=2)


def post_token_ids(spark: SparkSession, base: str, num_words: int = 50000) -> DataFrame:
    p = posts(spark, base)
    vocab = post_vocabulary(spark, base)
    return corpus.to_ids(post_words(p), "post_id", "words", vocab, oov_id=1, num_words=num_words)


def post_padded_sequences(spark: SparkSession, base: str, maxlen: int = 144, padding: str = "post") -> DataFrame:
    ids = post_token_ids(spark, base)
    return ids.select("post_id", corpus.pad_sequences(F.col("ids"), maxlen, padding).alias("padded"))


POST_CLASS_NAMES_SQL = """
select post_id, label_class,
  case label_class when 0 then 'hate speech' when 1 then 'offensive language' when 2 then 'neither'
  else cast(label_class as varchar) end as class_name
from toxic_posts
"""
