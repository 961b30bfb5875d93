"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the folder of the tables,
and decides on all of them. All but the last return the columns of ``documents``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshow.llm.jaccard_join import similar_documents
from lakeshow.llm.line_index import without_shared_lines
from lakeshow.llm.packing import document_pieces, pack
from lakeshow.llm.quality import ACCEPTED, fit_quality, score_quality
from lakeshow.llm.scratch import save
from lakeshow.llm.secrets import find_secrets, redact
from lakeshow.llm.word_tokens import WORD_TOKENIZER


def _with_text(docs: DataFrame, text: F.Column) -> DataFrame:
    """``docs`` with new texts and their lengths."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model, "_quality").where(F.col("_quality") >= ACCEPTED).drop("_quality")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    return _with_text(without_shared_lines(docs).select(*docs.columns), F.col("text"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates."""
    groups = similar_documents(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the name of its kind in place of each secret."""
    found = find_secrets(docs.withColumnRenamed("secrets", "_own_secrets")).withColumn("text", redact(F.col("text"), F.col("secrets")))
    return _with_text(found.drop("secrets").withColumnRenamed("_own_secrets", "secrets").select(*docs.columns), F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' ids in pieces, each with its sequence and place there."""
    pieces = document_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return pack(save(pieces, "pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result written before the next begins."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
