"""Sentiment posts: cleaning, tokens, text statistics, duplicates, authors and term weights."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.functions.stemming import porter_stem
from kiln.operators import text as corpus
from kiln.operators.sampling import sample_rows
from kiln.operators.stats import literal_rows, top_n
from kiln.sources.tables import read_table

COLUMNS = ["tweet_id", "posted_at", "query_flag", "user_name", "text", "sentiment"]


def tweets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets")


def distinct_tweets(spark: SparkSession, base: str) -> DataFrame:
    """One row per tweet_id (rows sharing an id are identical copies)."""
    return tweets(spark, base).dropDuplicates(["tweet_id"])


def tweet_clean_text(spark: SparkSession, base: str) -> DataFrame:
    return distinct_tweets(spark, base).select("tweet_id", tx.clean_tweet("text").alias("clean_text"))


def tokens_table(docs: DataFrame, stop_words=tx.ENGLISH_STOP_WORDS) -> DataFrame:
    """tweet_id, tokens after cleaning and stop-word removal (possibly empty)."""
    return docs.select("tweet_id", tx.remove_stop_words(tx.space_tokens(tx.clean_tweet("text")), stop_words).alias("tokens"))


def tweet_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token lists; tweets left without a token are dropped (count them with ``empty_after_cleaning``)."""
    return tokens_table(distinct_tweets(spark, base)).where(F.size("tokens") > 0)


def empty_after_cleaning(spark: SparkSession, base: str) -> int:
    return tokens_table(distinct_tweets(spark, base)).where(F.size("tokens") == 0).count()


def _map_vocabulary(tok: DataFrame, fn, name: str) -> DataFrame:
    """Apply a per-word function once per distinct word (Arrow batches) and join it back in order."""
    @F.pandas_udf("string")
    def apply(words: pd.Series) -> pd.Series:
        return words.map(fn)

    occ = tok.select("tweet_id", F.posexplode("tokens").alias("pos", "token"))
    vocab = occ.select("token").distinct().select("token", apply("token").alias("mapped"))
    j = occ.join(vocab, "token")
    lists = j.groupBy("tweet_id").agg(F.array_sort(F.collect_list(F.struct("pos", "mapped"))).alias("_s"))
    return lists.select("tweet_id", F.transform("_s", lambda s: s["mapped"]).alias(name))


def tweet_stems(spark: SparkSession, base: str) -> DataFrame:
    """Porter stems of each tweet's tokens, in order."""
    return _map_vocabulary(tweet_tokens(spark, base), porter_stem, "stems")


def lemmatize(docs: DataFrame, key: str, dictionary: DataFrame) -> DataFrame:
    """``key, lemmas``: each of a document's ``tokens``, replaced once by the lemma of an entry whose form it equals.

    Of several entries for a form the smallest lemma counts; other tokens stay as they are.
    """
    entries = dictionary.where("form is not null and lemma is not null").groupBy(F.col("form").alias("token")).agg(F.min("lemma").alias("lemma"))
    known = docs.select(F.explode("tokens").alias("token")).distinct().join(entries, "token")
    found = docs.select(key, F.explode(F.array_distinct("tokens")).alias("token")).join(known, "token")
    pairs = found.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("token", "lemma"))).alias("_lemmas"))
    return docs.join(pairs, key, "left").select(key, F.transform(
        "tokens", lambda t: F.coalesce(F.try_element_at("_lemmas", t), t)).alias("lemmas"))


def tweet_lemmas(spark: SparkSession, base: str) -> DataFrame:
    """Each tweet's tokens with nouns in their base form, by the dictionary ``noun_lemmas``."""
    return lemmatize(tweet_tokens(spark, base), "tweet_id", read_table(spark, base, "noun_lemmas"))


def tweet_text_features(spark: SparkSession, base: str) -> DataFrame:
    """Counts over white-space separated words of the raw text."""
    d = distinct_tweets(spark, base)
    words = F.filter(F.split(F.col("text"), r"(?U)\s+"), lambda w: w != "")
    d = d.select("tweet_id", "text", words.alias("w"))

    def count(pred):
        return F.size(F.filter("w", pred)).cast("int")

    total_len = F.aggregate("w", F.lit(0), lambda acc, x: acc + F.length(x))
    return d.select(
        "tweet_id", F.size("w").cast("int").alias("n_words"),
        count(lambda x: x.startswith("#")).alias("n_hashtags"),
        count(lambda x: x.startswith("@")).alias("n_mentions"),
        count(lambda x: F.lower(x).startswith("http://") | F.lower(x).startswith("https://")).alias("n_urls"),
        count(lambda x: x.rlike("^[0-9]+$")).alias("n_numbers"),
        F.length("text").cast("int").alias("n_chars"),
        F.when(F.size("w") > 0, total_len / F.size("w")).alias("mean_word_length"))


def tweet_duplicate_summary(spark: SparkSession, base: str) -> DataFrame:
    t = tweets(spark, base)
    rows = t.count()
    uniq_all = t.distinct().count()
    uniq_text = t.select("text").distinct().count()
    data = [("all_columns", rows, uniq_all), ("text", rows, uniq_text)]
    df = literal_rows(spark, data, "subset string, rows bigint, unique_rows bigint")
    return df.select("subset", "rows", "unique_rows", (F.col("rows") - F.col("unique_rows")).alias("surplus_rows"),
                     (100.0 * F.col("unique_rows") / F.col("rows")).alias("unique_percent"),
                     (100.0 * (F.col("rows") - F.col("unique_rows")) / F.col("rows")).alias("surplus_percent"))


def tweet_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    g = tweets(spark, base).groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") >= 2)


def tweet_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct text: the one with the smallest tweet_id (a partial min_by aggregate)."""
    t = tweets(spark, base)
    best = t.groupBy("text").agg(F.min(F.struct(*[F.col(c) for c in COLUMNS])).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in COLUMNS])


def parse_posted_at(c) -> F.Column:
    """'Sun Jan 01 00:10:11 +0000 2023' to a timestamp; the weekday is not checked."""
    pat = r"^[A-Za-z]{3} ([A-Za-z]{3}) (\d{2}) (\d{2}:\d{2}:\d{2}) ([+-]\d{4}) (\d{4})$"
    ok = F.col(c).rlike(pat)
    text = F.concat_ws(" ", *[F.regexp_extract(c, pat, i) for i in (5, 1, 2, 3, 4)])
    return F.when(ok, F.try_to_timestamp(text, F.lit("yyyy MMM dd HH:mm:ss Z")))


def tweet_time_parse(spark: SparkSession, base: str) -> DataFrame:
    d = distinct_tweets(spark, base).select("tweet_id", parse_posted_at("posted_at").alias("posted_ts"))
    return d.select("tweet_id", "posted_ts", F.to_date("posted_ts").alias("posted_date"),
                    F.hour("posted_ts").cast("int").alias("posted_hour"))


def top_users_by_sentiment(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    g = tweets(spark, base).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("tweets"), F.count_if(F.col("sentiment") == 0).alias("negative"),
        F.count_if(F.col("sentiment") == 1).alias("positive"))
    top = top_n(g, [-F.col("tweets"), F.col("user_name")], n)
    return top.select("rank", "user_name", F.col("tweets").cast("long"), F.col("negative").cast("long"),
                      F.col("positive").cast("long"))


def user_dominant_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent label per author, ties to the larger label (both steps are partial aggregates)."""
    per = tweets(spark, base).groupBy("user_name", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("user_name").agg(F.max(F.struct("n", "sentiment")).alias("b"), F.sum("n").alias("total_rows"))
    return best.select("user_name", F.col("b.sentiment").alias("sentiment"), F.col("b.n").cast("long").alias("label_rows"),
                       F.col("total_rows").cast("long"))


def tweet_docs(spark: SparkSession, base: str, n_min: int = 1, n_max: int = 2, tweets_a_task: int = 25_000) -> DataFrame:
    """``tweet_id, terms`` of distinct tweets. A tweet has far more terms than words, so a task gets ``tweets_a_task`` or so, whatever the table's size."""
    t = tweets(spark, base)
    d = t.repartition(t.count() // tweets_a_task + 1, "tweet_id").dropDuplicates(["tweet_id"]).select("tweet_id", tx.vectorizer_tokens(tx.clean_tweet("text")).alias("tokens"))
    return d.select("tweet_id", tx.ngrams(F.col("tokens"), n_min, n_max).alias("terms"))


def tweet_ngram_counts(spark: SparkSession, base: str, n_min: int = 1, n_max: int = 2, min_df: int = 5,
                       max_df: float = 0.9, max_features: int = 10000) -> DataFrame:
    docs = tweet_docs(spark, base, n_min, n_max)
    n_docs = distinct_tweets(spark, base).count()
    return corpus.frequent_terms(corpus.term_totals(docs, "terms"), n_docs, min_df, max_df, max_features)


def tweet_tfidf(spark: SparkSession, base: str, sublinear: bool = False, n_min: int = 1, n_max: int = 2,
                min_df: int = 5, max_df: float = 0.9, max_features: int = 10000) -> DataFrame:
    docs = tweet_docs(spark, base, n_min, n_max)
    # term counts feed both the vocabulary and the weights: materialise them once
    tf = corpus.term_counts(docs, "tweet_id", "terms").persist()
    n_docs = docs.count()
    vocab = corpus.ngram_vocabulary(tf, n_docs, min_df, max_df, max_features)
    return corpus.tfidf(tf, vocab, "tweet_id", n_docs, sublinear)


def tweet_sample(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sample_rows(tweets(spark, base), "tweet_id", n, seed).select(*COLUMNS)


TWEET_DUPLICATE_SUMMARY_SQL = """
select 'all_columns' as subset, count(*)::bigint as rows, (select count(*) from (select distinct * from tweets))::bigint as unique_rows,
       (count(*) - (select count(*) from (select distinct * from tweets)))::bigint as surplus_rows,
       100.0 * (select count(*) from (select distinct * from tweets)) / count(*) as unique_percent,
       100.0 * (count(*) - (select count(*) from (select distinct * from tweets))) / count(*) as surplus_percent
from tweets
union all
select 'text', count(*)::bigint, count(distinct text)::bigint, (count(*) - count(distinct text))::bigint,
       100.0 * count(distinct text) / count(*), 100.0 * (count(*) - count(distinct text)) / count(*)
from tweets
"""

TWEET_DUPLICATE_GROUPS_SQL = """
select tweet_id, posted_at, query_flag, user_name, text, sentiment, count(*)::bigint as copies
from tweets group by all having count(*) >= 2
"""

TWEET_DEDUP_SQL = """
select distinct on (text) tweet_id, posted_at, query_flag, user_name, text, sentiment
from tweets order by text, tweet_id
"""

TOP_USERS_BY_SENTIMENT_SQL = """
select (row_number() over (order by count(*) desc, user_name))::int as rank, user_name, count(*)::bigint as tweets,
       count(*) filter (where sentiment = 0)::bigint as negative, count(*) filter (where sentiment = 1)::bigint as positive
from tweets group by user_name order by count(*) desc, user_name limit 10
"""

USER_DOMINANT_SENTIMENT_SQL = """
with c as (select user_name, sentiment, count(*) as n from tweets group by 1, 2)
select user_name, arg_max(sentiment, n * 10 + sentiment) as sentiment, max(n)::bigint as label_rows,
       sum(n)::bigint as total_rows
from c group by user_name
"""


def _shorten_runs_sql(expr: str) -> str:
    """DuckDB has no back-references: one replacement per letter and digit shortens runs of three or more."""
    for ch in "abcdefghijklmnopqrstuvwxyz0123456789":
        expr = f"regexp_replace({expr}, '{ch}{ch}{ch}+', '{ch}{ch}', 'g')"
    return expr


TWEET_CLEAN_TEXT_SQL = f"""
with d as (select distinct tweet_id, text from tweets),
s1 as (select tweet_id, regexp_replace(lower(text), '(?:https?://| www\\.)[^ ]*', '', 'g') as t from d),
s2 as (select tweet_id, regexp_replace(regexp_replace(t, '@[^\\s]+', '', 'g'), '[^a-zA-Z0-9]', ' ', 'g') as t from s1),
s3 as (select tweet_id, {_shorten_runs_sql("t")} as t from s2)
select tweet_id, array_to_string(list_filter(string_split(t, ' '), lambda x: x <> ''), ' ') as clean_text from s3
"""
