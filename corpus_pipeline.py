"""From raw documents to a tokenized training corpus, in five stages.

Each stage takes (session, documents, source folder) and returns a table, which
is written and read again before the next one starts, so a stage that fails can
be repeated alone. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.llm.byte_bpe import encoded_documents, rank_file_vocabulary
from tripyard.llm.quality_classifier import keep_good_documents
from tripyard.llm.robust_outliers import keep_usual_documents
from tripyard.llm.simhash import keep_one_of_each_group
from tripyard.llm.source_mixing import mix_sources
from tripyard.llm.tables import kept_table, read_table


def classify_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good_documents(docs, read_table(spark, source_dir, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers."""
    return keep_usual_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target
    weights; a doc_id can occur several times after this."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encoded_documents(docs, rank_file_vocabulary())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
