"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from kiln.llm.storage import written


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Relink the neighbours of each node to the smallest node among them and itself.

    ``larger_only`` moves neighbours above the node (large-star); otherwise those below it
    and the node itself move (small-star). ``links`` holds each link once, with src > dst.
    """
    both = links.select("src", "dst")
    if larger_only:
        both = both.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    near = both.join(smallest, "src")
    if larger_only:
        moved = near.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = (near.where("dst != low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
                 .unionByName(smallest.select("src", F.col("low").alias("dst"))))
    return moved.where("src != dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two bigint columns, ``src`` and ``dst``; direction, repeats, loops and rows with
    a null don't matter. Returns ``node, component`` for every node that has a link to another
    one. Large-star and small-star steps alternate until nothing moves; each step is a join
    and an aggregation, and its result is written to the shared folder.
    """
    links = (links.where("src != dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    links = written(links, "links")
    state = None
    while True:
        links = written(_towards_smallest(_towards_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if now == state:
            return links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        state = now
