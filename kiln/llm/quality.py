"""Quality of documents: length and repeats, and how far their characters and common words are from their language's."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from kiln.llm.storage import written

_WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """When a document is left out. Distances are Jensen-Shannon distances, 0 to 1."""
    least_words: int = 10
    repeated_percent: int = 20
    character_distance: float = 0.25
    character_words: int = 40  #: shorter documents aren't judged by their characters
    word_distance: float = 0.45
    common_word_words: int = 80  #: shorter documents aren't judged by their common words


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x)


def split_words(text: Column) -> Column:
    """Runs without ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _in_repeated_windows(words: Column) -> Column:
    """How many words stand in windows of five words that occur twice or more."""
    window = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - _WINDOW), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(_WINDOW))))
    placed = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    twins = lambda s: F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))
    steps = lambda starts: F.transform(starts, lambda at, i: F.least(F.lit(_WINDOW), F.get(starts, i + 1) - at))  # least skips the null behind the last
    covered = lambda hashes: _total(_let(F.sort_array(_let(placed(hashes), twins)["at"]), steps))
    return F.when(F.size(words) <= _WINDOW, 0).otherwise(_let(_let(words, window), lambda hashes: F.when(
        F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered(hashes)))).cast("bigint")


#: Character classes that a text is compared by; the rest, mostly small letters, is a class of its own.
_CLASSES = (r"\p{Lu}", "[0-9]", r"[.,;:!?\"'()-]", "[#*$%&|<>]")


def text_counts(text: Column, common: list[str]) -> Column:
    """Counts over a whole text, as a struct; null has no words.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines that
    have a word and equal an earlier line; ``n_repeat_words``, words in windows of five words that occur twice or more;
    ``characters``, numbers by class; ``common``, how often each of the ``common`` words occurs, and last all other words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    classes = F.array(F.char_length(F.translate(text, " \t\n\v\f\r", "")), F.char_length(text), *(F.regexp_count(text, F.lit(c)) for c in _CLASSES))
    listed = F.array(*map(F.lit, common)).cast("array<string>")
    number = lambda own: F.transform(listed, lambda w: F.size(own) - F.size(F.array_remove(own, w)))
    return _let(split_words(text), lambda words: _let(classes, lambda n: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        n[0].cast("bigint").alias("word_chars"),
        n[5].cast("bigint").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        _in_repeated_windows(words).alias("n_repeat_words"),
        F.array(n[1] - n[0], n[2], n[3], n[4], n[5], n[0] - n[2] - n[3] - n[4] - n[5]).alias("characters"),
        _let(F.filter(words, lambda w: w.isin(common)), lambda own: F.concat(number(own), F.array(F.size(words) - F.size(own)))).alias("common"))))


def common_words(docs: DataFrame, n_common: int = 50, least_share: float = 0.001) -> list[str]:
    """The ``n_common`` most frequent words with a letter of each language in ``docs`` (``text, lang``), and of all documents.

    Only languages with ``least_share`` of all words count, so that there are at most ``1 / least_share``. Words are counted in
    mergeable sketches of 10,000 counters: a language costs one small row in the shuffle.
    """
    words = docs.select("lang", F.explode(split_words(F.col("text"))).alias("word"))
    own = written(words.groupBy("lang").agg(F.count("*").alias("n"), F.expr("approx_top_k_accumulate(word, 10000)").alias("sketch")), "languages")
    least = (own.agg(F.sum("n")).first()[0] or 0) * least_share
    whole = own.groupBy(F.lit(True)).agg(F.sum("n").alias("n"), F.expr("approx_top_k_combine(sketch, 10000)").alias("sketch")).select("n", "sketch")  # no row for none
    top = F.expr(f"approx_top_k_estimate(sketch, {2 * n_common})")["item"]
    lists = (own.select("n", "sketch").unionByName(whole).where(F.col("n") >= max(1, least))
             .select(F.slice(F.filter(top, lambda w: w.rlike(r"\p{L}")), 1, n_common).alias("words")))
    return sorted({w for r in lists.collect() for w in r["words"]})


def divergence(own: Column | str, other: Column | str) -> Column:
    """Jensen-Shannon distance of two arrays of counts, from 0 for equal shares to 1; null if either has none."""
    def distance(p: Column, q: Column, n: Column, m: Column) -> Column:
        side = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
        return F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(p, q, lambda a, b: side(a / n, b / m) + side(b / m, a / n))) / 2))

    return _let(_total(own), lambda n: _let(_total(other), lambda m: F.when((n > 0) & (m > 0), distance(own, other, n, m))))


def _usual_counts(counted: DataFrame, least_share: float) -> DataFrame:
    """Sums of the arrays ``characters`` and ``common`` over the texts of each large enough ``lang``, and over all with null for ``lang``."""
    def arrays(sums: DataFrame) -> DataFrame:
        return sums.groupBy("lang").agg(*(F.array_sort(F.collect_list(F.when(F.col("of") == k, F.struct("at", "n"))))["n"].alias(k) for k in ("characters", "common")))

    each = lambda k: counted.select("lang", F.lit(k).alias("of"), F.posexplode(k).alias("at", "n"))
    sums = written(each("characters").unionByName(each("common")).groupBy("lang", "of", "at").agg(F.sum("n").alias("n")), "languages")
    size = sums.where("of = 'common'").groupBy("lang").agg(F.sum("n").alias("words"))
    large = size.where(F.col("lang").isNotNull() & (F.col("words") >= least_share * (size.agg(F.sum("words")).first()[0] or 0)))
    whole = sums.groupBy(F.lit(None).cast("string").alias("lang"), "of", "at").agg(F.sum("n").alias("n"))
    return arrays(sums.join(large, "lang", "left_semi").unionByName(whole))


def judge(docs: DataFrame, limits: Limits = Limits(), least_share: float = 0.001) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (``doc_id, text, lang``).

    ``base_failed`` marks short and repetitive texts. The others are compared with all documents of their language, or with the
    whole corpus where the language is null or holds less than ``least_share`` of the words. Shares of character
    classes or common words that are too far off mean tables, shouting, stray symbols or another language: ``kept`` is false for a
    failed text, and for one with enough words whose distance is over the limit. A text without words has a null distance of words.
    Repeated rows come back as often as they went in, in no order; an empty table gives an empty result.
    """
    counts = text_counts(F.col("text"), common_words(docs, least_share=least_share))
    counted = written(docs.select("doc_id", "lang", counts.alias("c")).select("doc_id", "lang", "c.*"), "text-counts")
    usual = [r.asDict() for r in _usual_counts(counted, least_share).collect()]  # at most 1 / least_share languages
    table = docs.sparkSession.createDataFrame([(r["lang"], r["characters"], r["common"]) for r in usual if r["lang"] is not None],
                                              "of string, usual_characters array<bigint>, usual_common array<bigint>")
    whole = next((r for r in usual if r["lang"] is None), {"characters": [], "common": []})
    far = lambda k: divergence(F.col(k), F.coalesce(f"usual_{k}", F.array(*map(F.lit, whole[k])).cast("array<bigint>")))
    measured = counted.join(F.broadcast(table), F.col("lang") == F.col("of"), "left").select(
        *counted.columns, far("characters").alias("character_distance"), far("common").alias("word_distance"))
    n = F.col("n_words")
    failed = (n < limits.least_words) | (100 * F.col("n_repeat_words") > limits.repeated_percent * n)
    strange = (((n >= limits.character_words) & (F.col("character_distance") > limits.character_distance))
               | ((n >= limits.common_word_words) & (F.col("word_distance") > limits.word_distance)))
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                           (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"), "character_distance", "word_distance")
