"""Prose lines: reading, next-word examples and greedy next-word generation.

The generator is a back-off n-gram model learned with group-bys: for each context of
up to three previous words it keeps the most frequent next word. Generation runs
over a table of seeds, one join per generated word, so many seeds extend in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import text as tx
from kiln.operators import text as corpus
from kiln.session import shared_dir
from kiln.sources.tables import read_table

MAX_ORDER = 3


def prose_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prose_lines")


def read_lines(df: DataFrame) -> DataFrame:
    """Non-blank lines with outer Unicode white space removed."""
    kept = df.where(F.col("line_text").rlike(r"(?U)\S"))
    return kept.select("line_id", tx.strip_unicode_space("line_text").alias("line_text"))


def prose_line_read(spark: SparkSession, base: str) -> DataFrame:
    return read_lines(prose_lines(spark, base))


def line_words(spark: SparkSession, base: str) -> DataFrame:
    return prose_line_read(spark, base).select("line_id", tx.prose_words("line_text").alias("words"))


def prose_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """word, id, count with ids from 1 by falling count, ties by first use."""
    return corpus.frequency_vocabulary(line_words(spark, base), "line_id", "words", first_id=1)


def line_ids(spark: SparkSession, base: str) -> DataFrame:
    w = line_words(spark, base)
    return corpus.to_ids(w, "line_id", "words", prose_vocabulary(spark, base), oov_id=None)


def prose_prefix_examples(spark: SparkSession, base: str) -> DataFrame:
    """For words w1..wm of a line: one row per i in 2..m with the ids of w1..w(i-1) and of wi.

    Positions are exploded first and each row slices its own context, so a long line
    never builds all its prefixes in one value.
    """
    ids = line_ids(spark, base).where(F.size("ids") >= 2)
    pos = ids.select("line_id", "ids", F.explode(F.sequence(F.lit(2), F.size("ids"))).alias("position"))
    return pos.select("line_id", F.col("position").cast("int"),
                      F.slice("ids", 1, F.col("position") - 1).alias("context"),
                      F.element_at("ids", F.col("position")).alias("next_id"))


def next_word_table(ids: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Best next word per context of 0..max_order previous ids: ``order, ctx, next_id, n``.

    Ties in count go to the smaller id.
    """
    parts = []
    for k in range(0, max_order + 1):
        pos = ids.where(F.size("ids") >= k + 1).select(
            F.col("ids"), F.explode(F.sequence(F.lit(k + 1), F.size("ids"))).alias("i"))
        ctx = F.array_join(F.slice("ids", F.col("i") - k, k), " ") if k > 0 else F.lit("")
        ev = pos.where(F.col("i") > k).select(F.lit(k).alias("order"), ctx.alias("ctx"),
                                              F.element_at("ids", F.col("i")).alias("next_id"))
        parts.append(ev)
    ev = parts[0]
    for p in parts[1:]:
        ev = ev.unionByName(p)
    counts = ev.groupBy("order", "ctx", "next_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("order", "ctx").agg(F.max(F.struct("n", (-F.col("next_id")).alias("neg"))).alias("b"))
    return best.select("order", "ctx", (-F.col("b.neg")).cast("int").alias("next_id"), F.col("b.n").alias("n"))


def default_seeds(spark: SparkSession, base: str, words: int = 3, every: int = 10) -> DataFrame:
    """The first ``words`` words of every ``every``-th kept line (line order)."""
    from kiln.operators.stats import global_rank
    lines = global_rank(line_words(spark, base), ["line_id"], "_r")
    return lines.where(((F.col("_r") - 1) % every == 0) & (F.size("words") > 0)).select(
        F.array_join(F.slice("words", 1, words), " ").alias("seed")).distinct()


def generate(seeds: DataFrame, vocab: DataFrame, table: DataFrame, next_words: int = 10,
             max_order: int = MAX_ORDER, checkpoint_every: int = 2) -> DataFrame:
    """Extend every cleaned seed greedily by ``next_words`` words with the back-off table.

    Each step looks up the seed's last 0..max_order ids in the table (one equi-join) and
    appends the next word of the longest context found. Seed words outside the
    vocabulary get id -1, which matches no context.
    """
    spark = seeds.sparkSession
    shared_dir(spark, "generate")
    # both are read once per generated word: materialise them in the shared checkpoint folder
    vocab = vocab.checkpoint()
    table = table.checkpoint()
    words = seeds.select("seed", tx.prose_words("seed").alias("_w"))
    ids = corpus.to_ids(words, "seed", "_w", vocab, oov_id=-1)
    cur = words.join(ids, "seed").select("seed", "_w", F.col("ids").alias("_ids"))
    words_of = vocab.select(F.col("id").alias("_nid"), F.col("word").alias("_next_word"))
    for step in range(next_words):
        cands = []
        for k in range(0, max_order + 1):
            ctx = F.array_join(F.slice("_ids", F.greatest(F.size("_ids") - k + 1, F.lit(1)), k), " ") if k > 0 else F.lit("")
            cands.append(F.when(F.size("_ids") >= k, F.struct(F.lit(k).alias("order"), ctx.alias("ctx"))))
        ex = cur.select("seed", F.explode(F.filter(F.array(*cands), lambda c: c.isNotNull())).alias("c"))
        hit = ex.select("seed", "c.order", "c.ctx").join(table, ["order", "ctx"])
        best = hit.groupBy("seed").agg(F.max(F.struct("order", "next_id")).alias("b"))
        best = best.select("seed", F.col("b.next_id").alias("_nid")).join(words_of, "_nid")
        cur = (cur.join(best, "seed", "left")
               .select("seed", F.concat("_w", F.array("_next_word")).alias("_w"),
                       F.concat("_ids", F.array(F.col("_nid"))).alias("_ids")))
        if (step + 1) % checkpoint_every == 0:
            cur = cur.checkpoint()
    return cur.select("seed", F.array_join("_w", " ").alias("generated"))


def next_word_generation(spark: SparkSession, base: str, seeds: list[str] | None = None,
                         next_words: int = 10) -> DataFrame:
    vocab = prose_vocabulary(spark, base)
    ids = corpus.to_ids(line_words(spark, base), "line_id", "words", vocab, oov_id=None)
    table = next_word_table(ids)
    if seeds is None:
        seed_df = default_seeds(spark, base)
    else:
        from kiln.operators.stats import literal_rows
        seed_df = literal_rows(spark, [(s,) for s in seeds], "seed string")
    return generate(seed_df, vocab, table, next_words)


PROSE_LINE_READ_SQL = """
select line_id, regexp_replace(line_text, '^\\s+|\\s+$', '', 'g') as line_text
from prose_lines where regexp_matches(line_text, '\\S')
"""
