"""The operators applied to the whole tables of a data folder.

Every job is ``job(spark, data_dir) -> DataFrame`` over the Parquet tables ``documents``,
``embeddings``, ``pages``, ``labels`` and ``conversations`` of that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areastats.llm import (
    alignment,
    conversations,
    html_text,
    jaccard,
    near_copies,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    search,
    subwords,
    urls,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the component of near copies they belong to."""
    return jaccard.jaccard_components(_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with the group of near copies they belong to, and whether they stay for it."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and keep-or-drop verdict of every document."""
    return quality_rules.apply_quality_rules(_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, data_dir, "documents"))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, data_dir, "documents")
    return quality_model.score_quality(docs, quality_model.train(docs, _table(spark, data_dir, "labels")))


def words_in(text: str) -> Column:
    """Number of words of a text column: runs of anything but the six ASCII white-space characters."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of 2,048 words packed from all documents; copies and near copies are kept apart."""
    docs = _table(spark, data_dir, "documents")
    # Near copies are found by id, so a text without one gets its hash for this.
    docs = docs.withColumns({"text_hash": F.xxhash64("text"), "key": F.coalesce("doc_id", F.xxhash64("text"))})
    groups = jaccard.copy_groups(docs, "key").where("copy_group is not null")
    groups = groups.select(F.col("doc_id").alias("key"), "text_hash", "copy_group").distinct()
    # Words are counted first, so that the join moves no texts.
    rows = docs.select("doc_id", "source", "key", "text_hash", words_in("text").alias("n_words"))
    rows = rows.join(groups, ["key", "text_hash"], "left").checkpoint()
    return packing.pack(rows, F.col("n_words"), F.col("copy_group"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners by inner product of every twentieth vector, among all vectors."""
    return search.top_products(_table(spark, data_dir, "embeddings"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal conversations as training text."""
    return conversations.format_conversations(_table(spark, data_dir, "conversations"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword ids of every document, by the model file that TOKENIZER_DIR holds."""
    return subwords.encode_texts(_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow-or-block verdict for the URL of every page."""
    return urls.judge_urls(_table(spark, data_dir, "pages"))


def token_alignment(spark: SparkSession, data_dir: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two tokenizers, files in TOKENIZER_DIR, line up in every document."""
    a, b = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (a, b))
    stored = alignment.encode_both(_table(spark, data_dir, "documents"), a, b)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    groups = alignment.token_groups(stored, a, b).select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", digest)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return groups.join(alignment.link_scores(stored, a, b), "row").select(columns)
