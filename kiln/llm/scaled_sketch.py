"""Document fingerprints whose size follows the document: all shingle hashes below a fixed share of the range, and all of a short text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kiln.llm.storage import free_name


def with_sketch(docs: DataFrame, text: str, sketch: str, share: int = 8, words: int = 5, least: int = 64) -> DataFrame:
    """``docs`` with the struct column ``sketch``: ``hashes``, the sorted hashes of the text's shingles that lie in the lowest ``1 / share`` of the range, and ``upto``.

    Shingles are ``words`` lower-case words in a row; a shorter text is one shingle, and null counts as empty. The ``least``
    lowest hashes are always kept, so that a short text has all of its own. No hash of the text up to ``upto`` is left out. The
    sketch of two texts together is the union of theirs up to the lower ``upto``, and a part of a long text is found in it
    however different their lengths are.
    """
    parts, hashes = (free_name(docs, f"{sketch}_{n}") for n in ("words", "hashes"))
    limit = -(1 << 63) + (1 << 64) // share
    kept = F.filter(hashes, lambda h, i: (i < least) | (h < F.lit(limit)))
    upto = F.when(F.size(hashes) > least, F.greatest(F.lit(limit - 1), F.get(hashes, F.lit(least - 1)))).otherwise(F.lit((1 << 63) - 1))
    return (docs.withColumn(parts, F.split(F.trim(F.lower(F.coalesce(F.col(text), F.lit("")))), r"\s+"))
            .withColumn(hashes, F.expr(f"sort_array(array_distinct(transform(sequence(0, greatest(size(`{parts}`) - {words}, 0)), i -> xxhash64(slice(`{parts}`, i + 1, {words})))))"))
            .withColumn(sketch, F.struct(kept.alias("hashes"), upto.alias("upto"))).drop(parts, hashes))


def _shared(a: str, b: str) -> tuple[Column, Column, Column]:
    """Hashes in both sketches, and those of each one, as far as neither leaves any out."""
    upto = F.least(F.col(a)["upto"], F.col(b)["upto"])
    size = lambda sketch: F.size(F.filter(F.col(sketch)["hashes"], lambda h: h <= upto))
    return F.size(F.array_intersect(F.col(a)["hashes"], F.col(b)["hashes"])), size(a), size(b)


def likeness(a: str, b: str) -> Column:
    """Estimated share of the shingles of both texts together that they have in common (Jaccard); exact for short texts."""
    common, of_a, of_b = _shared(a, b)
    return common / (of_a + of_b - common)


def containment(a: str, b: str) -> Column:
    """Estimated share of the first text's shingles that the second has too; null if the sketches don't tell, as for a few words and a long text."""
    common, of_a, _ = _shared(a, b)
    return F.when(of_a > 0, common / of_a)


def printed(sketch: str) -> Column:
    """The sketch's hashes as text: 16 hex digits for each."""
    return F.array_join(F.transform(F.col(sketch)["hashes"], lambda h: F.lpad(F.hex(h), 16, "0")), "")


def version_likeness(versions: DataFrame, *also: str) -> DataFrame:
    """Fingerprints of a text, its edited version and an unrelated text, and how alike they are.

    ``versions`` has ``doc_id, text, edited_text, next_text``. Returns ``doc_id``, the columns ``also``, and ``fingerprint,
    edited_fingerprint, near_edited, near_next``.
    """
    own = versions
    for text, sketch in (("text", "own"), ("edited_text", "edited"), ("next_text", "next")):
        own = with_sketch(own, text, sketch)
    return own.select("doc_id", *also, printed("own").alias("fingerprint"), printed("edited").alias("edited_fingerprint"),
                      likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
