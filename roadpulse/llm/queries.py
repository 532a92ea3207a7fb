"""Entry points that apply the operators to whole tables of a data folder.

Each function takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and
returns the operator's result with short digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.embedding_dedup import near_duplicate_vectors
from roadpulse.llm.exact_topk import top_inner_products
from roadpulse.llm.language_id import predict_language
from roadpulse.llm.lexical_search import rank_documents
from roadpulse.llm.line_dedup import remove_repeated_lines
from roadpulse.llm.merkle import merkle_manifest, row_digest
from roadpulse.llm.minhash import near_duplicates
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.packing import pack_sequences
from roadpulse.llm.quality import judge_quality
from roadpulse.llm.secrets import BASE, find_secrets
from roadpulse.llm.substring_dedup import remove_repeated_passages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), percent=85).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens. The
    tokenizer's folder is taken from the environment variable TOKENIZER_DIR."""
    pieces = pack_sequences(_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each base kind, and where."""
    spans = F.col("spans")
    of_kind = lambda *kinds: F.filter(spans, lambda x: x["kind"].isin(*kinds))
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE]
    found = find_secrets(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed(of_kind(*BASE)), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of every hundredth vector with all others."""
    return top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings")).withColumnRenamed("id", "vec_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return judge_quality(docs, labels.where("quality = 1").select("doc_id")).select("doc_id", "lang", "quality.*")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that occur earlier."""
    left = remove_repeated_lines(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_removed", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of every document in a mix of sources with tempered weights."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "source", "mix.*")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest and proof of every document in a tree per language, and whether the proof
    still holds where a length was tampered with: in documents whose id has a CRC-32
    that 7 divides, one is added to ``n_chars``."""
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.col("n_chars").cast("long")
    digest = lambda n: row_digest("doc_id", "source", "lang", n, "text")
    found = merkle_manifest(_table(spark, folder, "documents"), digest(n_chars), F.when(chosen, digest(n_chars + 1)).otherwise(digest(n_chars)))
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them: those whose id
    has a CRC-32 that 5 doesn't divide. The others are held out, to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents")
    found = predict_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
