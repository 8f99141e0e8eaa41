"""Prepares the table of documents for training: good documents, once each, without personal data, packed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm.overlap import similar_documents
from audiencekit.llm.packing import pack
from audiencekit.llm.personal import mask_personal_data
from audiencekit.llm.quality import drop_toxic, resample
from audiencekit.llm.staging import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, and those that are less like the ones labelled good than like other text."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    # Toxic documents of good quality are an example of neither kind.
    good = F.when((F.col("quality") == 0) | F.coalesce(F.col("toxic") == 0, F.lit(True)), F.col("quality"))
    selected = resample(docs, labels.select("doc_id", good.alias("good"))).where("selected").select("doc_id").distinct()
    return drop_toxic(docs, labels).join(selected, "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose five-word sequences overlap by 80 % or more."""
    groups = similar_documents(docs, width=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and set n_chars to the new length."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and cut them into training sequences of 2,048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir))
    return docs
