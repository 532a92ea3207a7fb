"""From raw documents to token sequences for training.

``STAGES`` are applied in order. Each stage takes ``(spark, docs, folder)``, where
``docs`` is what the stage before it kept and ``folder`` holds the other tables, and
its result is written as Parquet and read again, so that a lost executor repeats
one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.line_dedup import remove_repeated_lines
from roadpulse.llm.minhash import near_duplicates
from roadpulse.llm.mixing import mix_sources
from roadpulse.llm.packing import pack_sequences
from roadpulse.llm.quality import judge_quality
from roadpulse.operators.joins import broadcast_if_small
from roadpulse.sources.storage import materialize, scratch_dir


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled as good. Null and empty texts stay."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = judge_quality(docs, labels.where("quality = 1").select("doc_id"), out=(name := _unused(docs, "judged")))
    return judged.where(F.col(name)["kept"]).drop(name)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that occur earlier; those made of such lines only go."""
    left = remove_repeated_lines(docs, removed_col=(name := _unused(docs, "removed")))
    left = left.where((F.col(name) == 0) | (F.col("text") != "")).drop(name)
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    copies = near_duplicates(docs).where("not kept").select(F.col("id").alias("doc_id")).distinct().checkpoint()
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and documents of small sources up to one and a half times."""
    return mix_sources(docs, out=(name := _unused(docs, "mix"))).drop(name)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens. The tokenizer's folder is
    taken from the environment variable TOKENIZER_DIR."""
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", one_of_each_group),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"{work}/{name}")
    return docs
