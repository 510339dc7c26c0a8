"""Training corpus in five stages: from raw documents to token ids.

Each stage takes the documents that the one before kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.llm import chunked_bpe, decontamination, pseudonyms, simhash, toxicity
from kiln.llm.queries import pseudonym_key, tokenizer_file
from kiln.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents that the classifier learnt from the labelled documents finds toxic."""
    labelled = toxicity.learning_rows(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Leave out documents of which a twentieth or more stands in benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pseudonymise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data by pseudonyms."""
    return pseudonyms.pseudonymise_documents(docs, pseudonym_key(spark))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Add each document's token ids and the text they stand for."""
    return chunked_bpe.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", pseudonymise),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
