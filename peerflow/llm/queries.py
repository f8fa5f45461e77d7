"""The corpus jobs over a folder of Parquet tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerflow.llm import byte_bpe, exact_dedup, near_dedup, packing, passages, personal_data, quality, token_files, toxicity, vector_links
from peerflow.llm.shared import read_table
from peerflow.llm.word_ids import default_tokenizer
from peerflow.plans.io import run_folder


def remainder(folds: int) -> Column:
    """The fold of a document, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return exact_dedup.exact_copies(read_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies and its number of direct links."""
    return near_dedup.near_copies(read_table(spark, folder, "documents"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read back where each one lies, with a checksum of its ids."""
    path = f"{run_folder(spark, 'tokens')}/ids"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, default_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.packed_documents(read_table(spark, folder, "documents"), default_tokenizer())


def byte_bpe_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with byte-level BPE and decoded again, as digests."""
    return byte_bpe.round_trips(read_table(spark, folder, "documents"), byte_bpe.default_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of all ids is held out from learning."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = remainder(5) == 0
    lexicon = toxicity.fit_lexicon(toxicity.training_rows(docs, labels, ~held_out))
    scores = toxicity.scored(docs, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; a quarter of all ids is held out from learning."""
    held_out = remainder(4) == 2
    scores = quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch of 50 words or more that occurs more than once in the documents."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near-identical ones of the same label."""
    return vector_links.linked_vectors(read_table(spark, folder, "embeddings"))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of their places, and all places.

    The digest covers what its format alone settles; account numbers, which also
    depend on the words around them, appear in ``spans`` only.
    """
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    by_format = F.filter("findings", lambda f: f["kind"] != "iban")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data.personal_data(read_table(spark, folder, "documents")).select(
        "doc_id", *(count(kind) for kind in ("email", "ip", "card", "phone")),
        F.sha2(listed(by_format), 256).alias("base_sha256"),
        listed(F.filter("findings", lambda f: f["score"] >= personal_data.KEPT)).alias("spans"),
    )
