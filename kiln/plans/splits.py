"""How the classes of fruit, tweets and voice clips fall into the parts of their splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.audio import decode
from kiln.operators.sampling import stratified_split
from kiln.plans.fruit import split_fruit
from kiln.plans.speech import intent_label
from kiln.plans.text_models import sentiment_docs, three_way_split
from kiln.sources.tables import read_table


def class_counts(rows: DataFrame, label: str, part: str, parts: Sequence[str]) -> DataFrame:
    """``class_label, part, class_rows, part_rows, share`` for every class and each of ``parts``, also where no row falls."""
    counts = rows.groupBy(F.col(label).cast("string").alias("class_label")).agg(
        F.count("*").alias("class_rows"), *[F.count_if(F.col(part) == p).alias(p) for p in parts])
    return counts.unpivot(["class_label", "class_rows"], list(parts), "part", "part_rows").select(
        "class_label", "part", "class_rows", "part_rows", (F.col("part_rows") / F.col("class_rows")).alias("share"))


def split_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows per class in each part of the stratified splits that the classifiers are trained and tested on."""
    clips = decode(read_table(spark, base, "command_clips")).where("ok").select("clip_id", intent_label().alias("intent"))
    tweets = three_way_split(sentiment_docs(spark, base), "tweet_id", "label")
    names = ("train", "evaluation", "test")
    labelled = [d.select(F.col("label").cast("int").alias("sentiment"), F.lit(n).alias("split")) for n, d in zip(names, tweets)]
    reports = {"fruit": class_counts(split_fruit(spark, base), "quality", "split", ("train", "test")),
               "clips": class_counts(stratified_split(clips, "clip_id", "intent"), "intent", "split", ("train", "test")),
               "tweets": class_counts(labelled[0].union(labelled[1]).union(labelled[2]), "sentiment", "split", names)}
    first, *rest = [r.select(F.lit(name).alias("dataset"), "*") for name, r in reports.items()]
    for r in rest:
        first = first.unionByName(r)
    return first
