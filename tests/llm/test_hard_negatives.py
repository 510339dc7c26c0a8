"""Mined negatives against a plain search over all pairs of small made-up vectors."""

import math
import random

import numpy as np
import pytest

from kiln.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, vector string, score string"


def plain_search(rows, every):
    own = {}
    for i, label, v in sorted((r for r in rows if None not in r[:2] and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])), key=lambda r: r[:2]):
        own.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in v]))
    out = set()
    for a, (label, v) in own.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in own.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fit = [(n, i) for n, i, other in scores if other != label and -30 * p <= -100 * n <= -90 * p]
            out |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fit[:10], 1)}
    return out


@pytest.mark.parametrize("width, spread, at_once", [(12, 0.2, 20_000), (3, 0.0, 7), (40, 1.0, 20_000)])
def test_negatives_match_all_pairs(spark, width, spread, at_once):
    pick = random.Random(width)
    centres = [[pick.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = [(i, i % 4 if pick.random() < 0.8 else 0, [c + pick.gauss(0, spread) for c in centres[i % 4]]) for i in range(300)]
    rows += [(300, 1, None), (None, 1, [1.0]), (304, None, [1.0]), (308, 2, [float("nan")] * width), (312, 2, [None, 1.0]), (316, 2, [float("inf")]), (320, 1, [1.0]), (324, 1, []),
             rows[4], rows[8], (12, 9, [0.5] * width)]
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(table, every=4, anchors_at_once=at_once).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_search(rows, 4) != set()


def test_no_rows_no_anchors_and_one_label(spark):
    for rows in ([], [(1, 1, [1.0], "", "")], [(0, 1, [1.0], "", ""), (1, 1, [1.0], "", "")]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_summaries_enclose_inner_products():
    vectors = np.random.default_rng(1).normal(size=(50, 21))
    exact = vectors @ vectors.T
    for mean, far in hard_negatives.summaries(vectors):
        assert (abs(exact - mean @ mean.T) <= far @ far.T + 1e-9).all()
