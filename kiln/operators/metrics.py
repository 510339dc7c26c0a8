"""Evaluation as aggregates: regression errors, confusion counts, per-class scores and ROC curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.stats import literal_rows, running_before


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> dict:
    """n, mse, rmse, mae, r2 and explained variance (population variances), row-wise errors."""
    e = F.col(label) - F.col(pred)
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
               F.var_pop(label).alias("vy"), F.var_pop(e).alias("ve")).first()
    mse = r["mse"]
    vy = r["vy"]
    return {"n": r["n"], "mse": mse, "rmse": mse ** 0.5 if mse is not None else None, "mae": r["mae"],
            "r2": (1 - mse / vy) if vy else None, "explained_variance": (1 - r["ve"] / vy) if vy else None}


def confusion_counts(df: DataFrame, label: str, pred: str, classes: Sequence) -> dict:
    rows = df.groupBy(label, pred).count().collect()
    cells = {(a, p): 0 for a in classes for p in classes}
    for r in rows:
        cells[(r[0], r[1])] = cells.get((r[0], r[1]), 0) + r[2]
    return cells


def scores_from_counts(cells: dict, classes: Sequence, positive=None) -> dict:
    total = sum(cells.values())
    per = {}
    for c in classes:
        tp = cells.get((c, c), 0)
        fp = sum(v for (a, p), v in cells.items() if p == c and a != c)
        fn = sum(v for (a, p), v in cells.items() if a == c and p != c)
        prec = tp / (tp + fp) if tp + fp else 0.0
        rec = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[c] = {"precision": prec, "recall": rec, "f1": f1, "support": tp + fn}
    acc = sum(cells.get((c, c), 0) for c in classes) / total if total else None
    out = {"n": total, "accuracy": acc,
           "macro_f1": sum(p["f1"] for p in per.values()) / len(per) if per else None,
           "weighted_f1": (sum(p["f1"] * p["support"] for p in per.values()) / total) if total else None,
           "per_class": per}
    if positive is not None:
        out.update({k: per[positive][k] for k in ("precision", "recall", "f1")})
    return out


def classification_metrics(df: DataFrame, label: str, pred: str, classes: Sequence, positive=None) -> dict:
    return scores_from_counts(confusion_counts(df, label, pred, classes), classes, positive)


def classification_report(df: DataFrame, label: str, pred: str, classes: Sequence) -> DataFrame:
    """Confusion cells (zeros included) with per-class precision, recall, F1 and support on the diagonal."""
    cells = confusion_counts(df, label, pred, classes)
    s = scores_from_counts(cells, classes)
    total = s["n"] or 1
    rows = []
    for a in classes:
        for p in classes:
            pc = s["per_class"][a] if a == p else None
            rows.append((int(a), int(p), int(cells[(a, p)]), cells[(a, p)] / total,
                         pc and pc["precision"], pc and pc["recall"], pc and pc["f1"], pc and pc["support"]))
    return literal_rows(df.sparkSession, rows, "actual int, predicted int, count bigint, share double, "
                        "precision double, recall double, f1 double, support bigint")


def roc_curve(df: DataFrame, label: str, score: str, positive=1) -> DataFrame:
    """One point per distinct score (shares of positives and negatives scoring at least it),
    plus the origin at +infinity, and the trapezoid area on every row.

    Scores are grouped first; running totals over the distinct scores use the
    distributed global order, so no step sorts all rows in one task.
    """
    g = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == positive).alias("_tp"), F.count_if(F.col(label) != positive).alias("_fp"))
    tot = g.agg(F.sum("_tp").alias("P"), F.sum("_fp").alias("N")).first()
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    tp_b = running_before(g, [-F.col("threshold")], "_tp", "_tpb")
    both = running_before(tp_b, [-F.col("threshold")], "_fp", "_fpb")
    pts = both.select("threshold",
                      ((F.col("_fpb") + F.col("_fp")) / F.lit(N or 1.0)).alias("fpr"),
                      ((F.col("_tpb") + F.col("_tp")) / F.lit(P or 1.0)).alias("tpr"),
                      (F.col("_fpb") / F.lit(N or 1.0)).alias("_fpr0"), (F.col("_tpb") / F.lit(P or 1.0)).alias("_tpr0"))
    auc = pts.agg(F.sum((F.col("fpr") - F.col("_fpr0")) * (F.col("tpr") + F.col("_tpr0")) / 2).alias("auc")).first()["auc"]
    origin = literal_rows(df.sparkSession, [(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    out = origin.unionByName(pts.select(F.col("threshold").cast("double"), "fpr", "tpr"))
    return out.withColumn("auc", F.lit(auc).cast("double"))


def roc_auc(df: DataFrame, label: str, score: str, positive=1) -> float:
    """Probability that a random positive outranks a random negative, ties counting half."""
    g = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == positive).alias("_tp"), F.count_if(F.col(label) != positive).alias("_fp"))
    tot = g.agg(F.sum("_tp").alias("P"), F.sum("_fp").alias("N")).first()
    P, N = float(tot["P"] or 0), float(tot["N"] or 0)
    if not P or not N:
        return None
    b = running_before(g, [F.col("s")], "_fp", "_neg_below")
    v = b.agg(F.sum(F.col("_tp") * (F.col("_neg_below") + 0.5 * F.col("_fp"))).alias("a")).first()["a"]
    return float(v) / (P * N)
