from kiln.operators.text import term_totals
from kiln.plans.tweets import lemmatize, tweet_docs


def test_lemmas_replace_exact_forms_once(spark):
    docs = spark.createDataFrame([(1, ["mice", "always", "mice", "feet"]), (2, ["plain"])], "id long, tokens array<string>")
    nouns = spark.createDataFrame([("mice", "mouse"), ("mice", "mus"), ("mouse", "rodent"), ("feet", "foot"), (None, "x")],
                                  "form string, lemma string")
    want = {1: ["mouse", "always", "mouse", "foot"], 2: ["plain"]}
    assert {r.id: r.lemmas for r in lemmatize(docs, "id", nouns).collect()} == want
    assert [r.lemmas for r in lemmatize(docs, "id", nouns.limit(0)).orderBy("id").collect()] == [r.tokens for r in docs.collect()]


def test_term_totals_group_terms_only(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b", "a b"]), (2, ["b"]), (3, []), (4, None)], "id long, terms array<string>")
    totals = term_totals(docs, "terms")
    assert {tuple(r) for r in totals.collect()} == {("a", 1, 1), ("b", 2, 3), ("a b", 1, 1)}
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_tasks_get_few_tweets_of_any_table(spark, tmp_path):
    # Made-up tweets, each stored twice.
    rows = [(i % 50, f"word{i % 50} again") for i in range(100)]
    spark.createDataFrame(rows, "tweet_id long, text string").write.parquet(f"{tmp_path}/tweets.parquet")
    docs = tweet_docs(spark, str(tmp_path), tweets_a_task=10)
    assert docs.count() == 50 and docs.rdd.getNumPartitions() == 11
