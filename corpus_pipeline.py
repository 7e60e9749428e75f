"""Turns a document table into packed training sequences, stage by stage.

Every stage takes (spark, docs, data folder) and returns a table that is written and read
again before the next one.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import jaccard, packing, personal_data, quality_model, quality_rules
from areastats.llm.jobs import words_in
from areastats.session import fresh_folder


def drop_noise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier scores well.

    It learns from the folder's own labelled documents, which still hold the noise that an
    earlier stage has removed here.
    """
    labels, labelled = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("labels", "documents"))
    return quality_model.keep_good(docs, quality_model.train(labelled, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return jaccard.drop_similar(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The places of all documents in training sequences of 2,048 words."""
    return packing.pack(docs, words_in("text"), F.xxhash64("text"))


STAGES = [
    ("quality rules", drop_noise),
    ("quality classifier", drop_low_quality),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = fresh_folder(spark, "corpus")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
