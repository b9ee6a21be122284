"""From raw documents to packed training sequences, in five stages.

Each stage works on all that its predecessor kept. Stages are stored between
each other, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varzea.llm import languages, overlaps, packing, private, quality
from varzea.llm.tables import corpus_table
from varzea.workspace import stored


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is clear, learning from the labelled ones."""
    return languages.keep_clear(docs, languages.fit(docs))


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents that pass the quality rules."""
    return quality.keep_good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return overlaps.keep_one_of_each_group(docs)


def anonymous(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts."""
    return private.redact_private(docs, private.fit_tagger(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places all documents in sequences of fixed length."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", identified),
    ("quality", good),
    ("near_duplicates", distinct),
    ("personal_data", anonymous),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs all stages on the ``documents`` table; returns the packed pieces."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
