"""Ready-to-run jobs over the tables of texts, pages and vectors.

Each job takes a session and the folder of the tables, runs one operation of
this package over a whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekit.llm import (
    copies, forest, grammar, maintext, negatives, overlap, packing, personal, pieces, quality, repeats, topk, urltree,
)
from audiencekit.llm.staging import new_folder
from audiencekit.llm.vectors import usable_vectors

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    packed = packing.pack(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and check each document as read back."""
    path = new_folder(spark)
    grammar.write_token_files(_table(spark, tables_dir, "documents"), path, _vocabulary("byte_bpe_50k.json"))
    return grammar.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    encoded = pieces.encode_pieces(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def top_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest whole-number inner products of every hundredth vector with all others."""
    rows = usable_vectors(_table(spark, tables_dir, "embeddings")).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 1024)).alias("vector")
    )
    return topk.top_products(rows, rows.where("vec_id % 100 = 0"), k=10)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors that the forest finds for every twentieth vector."""
    rows = usable_vectors(_table(spark, tables_dir, "embeddings")).where(F.exists("vector", lambda x: x != 0))
    return forest.near_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word sequences overlap by 85 % or more."""
    return overlap.similar_documents(_table(spark, tables_dir, "documents"))


def selected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weight of each document and whether it is drawn as one like those labelled good."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    return quality.resample(_table(spark, tables_dir, "documents"), labels)


def personal_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, a digest of what the patterns find, and all spans."""
    found = personal.personal_data(_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule and verdict for the url of every page."""
    return urltree.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, and how many of its words its host repeats."""
    texts = maintext.main_text(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")


def equal_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays of those with exactly the same text."""
    found = copies.equal_texts(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Five hard negatives for each of the five positives of every hundredth vector.

    ``vectors`` has vec_id, label and embedding; components count in steps of 1/256.
    """
    rows = usable_vectors(vectors, "embedding", "label")
    whole = F.transform("vector", lambda x: F.floor(x * 256))
    return negatives.hard_negatives(rows.select("vec_id", "label", whole.alias("vector")), F.col("vec_id") % 100 == 0)


def repeated_runs(documents: DataFrame) -> DataFrame:
    """How many runs each document has, the one that repeats most often, and digests of all runs and of the collapsed text."""
    found = repeats.collapse_repeats(documents)
    fewer = lambda best, run: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(fewer(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    exponent = F.floor(F.col("best.length") * 1000 / F.col("best.period").cast("decimal(19,0)")).cast("long")
    return rows.select("doc_id", "n_runs", "best.*", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
