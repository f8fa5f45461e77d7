"""Token ids of a corpus in compact files, in ascending order of document id.

A file is a Parquet table.  Each row is a run of whole documents: their ids,
their numbers of tokens, and all their tokens in the word-aligned coding of
``simple8b`` with the offset of every block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from peerflow.llm.shared import partitions, text_slices
from peerflow.llm.simple8b import pack, unpack
from peerflow.llm.word_ids import WordEncoder

RUN_BYTES = 4 << 20  # of text in a run, unless a single document is longer
RUN = pa.schema([
    ("run", pa.int32()), ("before", pa.int64()),  # its place in the file, and the tokens ahead of it there
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("n", pa.int64()), ("words", pa.binary()), ("offsets", pa.binary()),
])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the files to the new folder ``path``.

    A null text counts as empty and is stored as its end id alone.  Rows with a
    null id come first.  Rows that repeat an id follow each other in any order.
    An empty table gives files without rows; other columns are not stored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, before = WordEncoder.of_worker(tokenizer), 0, 0
        for batch in batches:
            for part in text_slices(batch, "text", RUN_BYTES):
                ids, sizes = encoder.encode(part.column("text"), end_id)
                words, offsets = pack(ids)
                columns = [[run], [before], [part.column("id").to_pylist()], [sizes], [len(ids)], [words.tobytes()], [offsets.astype("<u4").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RUN, strict=True)], schema=RUN)
                run, before = run + 1, before + len(ids)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange(partitions(docs.sparkSession), "id").sortWithinPartitions("id")
    ordered.mapInArrow(encode, from_arrow_schema(RUN)).withColumn("part", F.spark_partition_id()).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files: its id, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                run = {name: batch.column(name)[row] for name in batch.schema.names}
                words, offsets = (np.frombuffer(run[name].as_buffer(), kind) for name, kind in (("words", "<u8"), ("offsets", "<u4")))
                ids = unpack(words, offsets, run["n"].as_py()).astype("<u4")
                sizes = run["sizes"].values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [run["doc_ids"].values, pa.array(ends - sizes + run["before"].as_py()), pa.array(sizes), pa.array(sums, pa.int64())],
                    [id_col, "start", "n_tokens", "ids_crc32"],
                )

    stored = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("part").agg(F.max(F.col("before") + F.col("n")).alias("tokens"))  # a row for each file
    starts = files.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("file_start"))
    placed = stored.join(F.broadcast(starts), "part").withColumn("before", F.col("before") + F.col("file_start"))
    return placed.mapInArrow(decode, f"{id_col} long, start long, n_tokens long, ids_crc32 long")
