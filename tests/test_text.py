import re
from collections import Counter

from kiln.plans import tweets


def test_ngram_counts_match_brute_force(spark, small):
    clean = {r.tweet_id: r.clean_text for r in tweets.tweet_clean_text(spark, small).collect()}
    df, tot = Counter(), Counter()
    for text in clean.values():
        toks = re.findall(r"[a-z0-9]{2,}", text)
        grams = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
        tot.update(grams)
        df.update(set(grams))
    n = len(clean)
    kept = {t: (df[t], tot[t]) for t in df if 5 <= df[t] <= 0.9 * n}
    top = sorted(kept, key=lambda t: (-kept[t][1], t))[:10000]
    want = {t: kept[t] for t in top}
    got = {r.term: (r.doc_freq, r.total_count) for r in tweets.tweet_ngram_counts(spark, small).collect()}
    assert got == want


def test_tfidf_rows_are_unit_length(spark, small):
    w = tweets.tweet_tfidf(spark, small)
    norms = w.groupBy("tweet_id").agg({"weight": "collect_list"}).collect()
    for r in norms[:200]:
        assert abs(sum(x * x for x in r[1]) - 1) < 1e-9
