"""A training corpus from raw documents, in stages that are stored one by one.

Every stage takes ``(spark, docs, folder)`` and works on all documents that
the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerflow.llm import exact_dedup, near_dedup, packing, passages, toxicity
from peerflow.llm.shared import read_table
from peerflow.llm.word_ids import default_tokenizer
from peerflow.plans.io import run_folder, write_new


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Toxic documents go; what is toxic is learned from the labelled documents of ``folder``."""
    labelled = toxicity.training_rows(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, toxicity.fit_lexicon(labelled))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text stays."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_dedup.without_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Passages of 50 words or more stay only where they occur first."""
    return passages.without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return packing.packed_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each result is stored and read again."""
    docs = read_table(spark, folder, "documents")
    target = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, start=1):
        docs = write_new(stage(spark, docs, folder), f"{target}/{number}-{name.replace(' ', '-')}")
    return docs
