"""Counts against a plain version, and verdicts on small made-up texts."""

import random
import re
from collections import Counter

from kiln.llm import quality

ODD = [None, "", " \n\n ", "one", "of of " * 300, "a\na\n a\n\x0b\n", "$$$ %% é É 12, x", "a b c d e", "a b c d e a b c d e"]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_match_a_plain_version(spark):
    pick = random.Random(7)
    texts = ODD + ["".join(w + pick.choice([" ", "  ", "\n", "\t"]) for w in pick.choices(["ab", "c", "É,", "d|"], k=pick.randint(0, 60))) for _ in range(60)]
    rows = [(i, t, pick.choice(["xx", None]), "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id bigint, text string, lang string, n_words string")
    got = quality.judge(docs).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == plain_counts(texts[r["doc_id"]])
        assert not (r["base_failed"] and r["kept"])
    assert quality.judge(docs.limit(0)).count() == 0


def test_texts_unlike_their_language_are_left_out(spark):
    pick = random.Random(8)
    common, rare = "the of and to in is that it".split(), ["".join(pick.choices("abcdefghij", k=6)) for _ in range(3000)]
    usual = lambda: " ".join(pick.choice(common) if pick.random() < 0.4 else pick.choice(rare) for _ in range(120))
    listing = " ".join(pick.sample(rare, 120))
    texts = [usual() for _ in range(60)] + [listing, usual().upper(), usual().replace(" ", "$$ "), usual().replace(" ", " 1 ")]
    docs = spark.createDataFrame([(i, t, "en" if i % 3 else None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in quality.judge(docs).where("not kept").collect()) == [60, 61, 62, 63]


def test_divergence_of_counts(spark):
    rows = [([1, 0], [0, 5]), ([2, 2], [1, 1]), ([0, 0], [1, 1]), ([3, 1], [1, 3])]
    got = [r[0] for r in spark.createDataFrame(rows, "a array<bigint>, b array<bigint>").select(quality.divergence("a", "b")).collect()]
    assert got[:3] == [1.0, 0.0, None] and abs(got[3] - 0.4344) < 1e-3
