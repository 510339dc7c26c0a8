"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from kiln.llm import chunked_bpe, decontamination, licenses, packing, pseudonyms, quality, ranking, repeats, simhash, toxicity


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.kiln.pseudonymKey``; without one a new random key, so that no run can be linked to another."""
    return spark.conf.get("spark.kiln.pseudonymKey", None) or secrets.token_hex(32)


def pseudonymised_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymise_documents(_table(spark, base, "documents"), pseudonym_key(spark))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model learnt from the labelled ones, a third of the ids held out."""
    docs = _table(spark, base, "documents")
    model = toxicity.fit_toxicity(toxicity.learning_rows(docs, _table(spark, base, "labels")))
    return toxicity.score_documents(docs, model)


def packed_token_index(spark: SparkSession, base: str) -> DataFrame:
    """Where each document's ids lie in newly written token files, with their number and checksum, read back from the files."""
    files = packing.write_token_files(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return packing.read_token_files(files)


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document stands in passages of 13 words of benchmark items, and in which items."""
    found = decontamination.find_passages(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return found.select(
        "doc_id", F.col("found.n_words").cast("bigint").alias("n_words"),
        decontamination.words_in_passages().alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")).cast("binary"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    return chunked_bpe.round_trip(_table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that near-copies link it to."""
    groups = simhash.near_duplicate_groups(_table(spark, base, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def removed_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document repeat 50 or more in a row of an earlier document, and the digest of the rest."""
    cut = repeats.without_repeats(_table(spark, base, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Licences of each document: places of the naming phrases, and the labels of all notices found."""
    found = licenses.find_licences(_table(spark, base, "documents"))
    phrases = F.filter("places", lambda p: p["exact"])
    starts = F.transform(phrases, lambda p: p["start"].cast("bigint"))
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.size(phrases).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), names(phrases).alias("base_labels"),
        names(F.col("places")).alias("labels"), F.coalesce(F.array_max(F.transform("places", lambda p: p["cover"])), F.lit(0.0)).alias("score"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Length, symbols and repeats of each document, and whether it is kept after comparison with its language."""
    return quality.judge(_table(spark, base, "documents"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return ranking.rank_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
