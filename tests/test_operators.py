import math

from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.operators import text as corpus
from kiln.operators.metrics import roc_auc, roc_curve
from kiln.operators.sampling import assign_folds, stratified_split


def test_cleaning_examples(spark):
    df = spark.createDataFrame([("@bob Sooooo GOOD!!! 1000 http://x.co/a",), ("RT @a: party 2024",), ("&#8220;",)], "t string")
    got = [r[0] for r in df.select(tx.clean_tweet("t")).collect()]
    assert got[0] == "soo good 100"
    posts = [r[0] for r in df.select(tx.clean_post("t")).collect()]
    assert posts[1] == "party" and posts[2] == ""


def test_padding_examples(spark):
    df = spark.createDataFrame([([1, 2, 3, 4],), ([1],)], "ids array<int>")
    got = [r[0] for r in df.select(corpus.pad_sequences(F.col("ids"), 3)).collect()]
    assert got == [[2, 3, 4], [1, 0, 0]]


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"])], "d int, terms array<string>")
    tf = corpus.term_counts(docs, "d", "terms")
    vocab = corpus.ngram_vocabulary(tf, 2, min_df=1, max_df=1.0, max_features=None)
    w = {(r.d, r.term): r.weight for r in corpus.tfidf(tf, vocab, "d", 2).collect()}
    idf_bb = math.log(3 / 2) + 1
    assert abs(w[(1, "bb")] - idf_bb / math.sqrt(1 + idf_bb ** 2)) < 1e-9 and abs(w[(2, "aa")] - 1) < 1e-9


def test_stratified_split_and_folds(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(101)]
    df = spark.createDataFrame(rows, "id long, y string")
    s = stratified_split(df, "id", "y", 0.2, 7)
    per = {r.y: r["count"] for r in s.where("split = 'test'").groupBy("y").count().collect()}
    assert sum(per.values()) == math.ceil(0.2 * 101)
    sizes = {r.y: r["count"] for r in df.groupBy("y").count().collect()}
    assert all(abs(per[c] - 0.2 * sizes[c]) < 1 for c in sizes)
    again = stratified_split(df.repartition(5), "id", "y", 0.2, 7)
    assert sorted(r.id for r in s.where("split='test'").collect()) == sorted(r.id for r in again.where("split='test'").collect())
    f = assign_folds(df, "id", "y", 5, 3)
    counts = f.groupBy("y", "fold").count().collect()
    for c, n in sizes.items():
        got = [r["count"] for r in counts if r.y == c]
        assert set(got) <= {n // 5, -(-n // 5)}


def test_roc_curve_and_auc(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.3), (1, 0.3)], "y int, s double")
    pts = sorted(((r.fpr, r.tpr) for r in roc_curve(df, "y", "s").collect()))
    assert pts[0] == (0.0, 0.0) and pts[-1] == (1.0, 1.0)
    # positives outrank negatives in 3 of 6 pairs and tie in one, which counts half
    assert abs(roc_auc(df, "y", "s") - 3.5 / 6) < 1e-12
    area = roc_curve(df, "y", "s").first().auc
    assert abs(area - 3.5 / 6) < 1e-12
