"""From raw documents to packed training sequences: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the last return documents
with the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import language, mixing, neighbours, packing, quality
from chainlake.llm.tables import among, stored

# More phrases per letter than any language's text needs: random characters, encoded data.
NO_LANGUAGE = 0.7


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier, taught by the labels table, rejects."""
    scores = quality.quality_scores(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return among(docs, stored(scores.where("predicted = 0").select("doc_id").distinct(), "poor-documents"), "left_anti")


def documents_in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents without letters, and those that read like none of the labelled languages."""
    found = language.identified(docs, language.fit(docs))
    rejected = found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("phrase_rate") > NO_LANGUAGE))
    return among(docs, stored(rejected.select("doc_id").distinct(), "no-language"), "left_anti")


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, the one with the smallest id."""
    found = neighbours.near_duplicates(docs)
    return among(docs, stored(found.where("doc_id <> component_id").select("doc_id").distinct(), "duplicates"), "left_anti")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources get their shares of 150 % of all words."""
    mixed = mixing.repeated(mixing.mix(docs, mixing.cycled_weights(docs), share=1.5, whole=True))
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences; one row per piece."""
    return packing.packed_pieces(docs)


STAGES = [
    ("quality", good_documents),
    ("language", documents_in_a_language),
    ("near duplicates", distinct_documents),
    ("mixing", mixed_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
