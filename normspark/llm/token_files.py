"""Token files: encoded documents as Parquet lists of token ids, in ascending document order.

Every row holds ``doc_id``, the file group ``part`` (ascending with ``doc_id``), the ids of
the part before it (``part_start``), ``n_tokens`` and the list ``token_ids``. Ids are
dictionary-encoded, other columns delta-encoded; small pages with column and offset indexes
let a reader fetch a few documents, or only the metadata, without reading the rest.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from normspark.llm.bpe import codec_for, read_spec
from normspark.llm.texts import slices

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_BYTES = 256 * 1024
SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, token_ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text whole, append ``end_id`` to each document and write the token files.

    Null and empty texts are the end id alone. Rows with equal ``doc_id`` stay separate
    rows, ordered by text; a null ``doc_id`` comes first.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    end = np.array([end_id], "<i4").tobytes()

    def run(batches):
        codec, part, done = codec_for(spec.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, 1):
                ids = [codec.encode(t) + end for t in piece.column(1).to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], "i8")
                offsets = np.concatenate([[0], np.cumsum(counts)])
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column(0).cast(pa.int64()),
                        pa.array(np.full(len(ids), part, "i4")),
                        pa.array(done + offsets[:-1]),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "token_ids"],
                )
                done += int(offsets[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(run, SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "true")
        .parquet(path)
    )


def document_offsets(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``n_tokens``, from metadata columns alone."""
    rows = spark.read.parquet(path)
    return _with_start(rows, rows).select("doc_id", "start", "n_tokens")


def _with_start(rows: DataFrame, stored: DataFrame) -> DataFrame:
    sizes = stored.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return rows.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start"))


def read_documents(spark: SparkSession, path: str, first: int, last: int) -> DataFrame:
    """``doc_id`` and ``token_ids`` of the documents from ``first`` to ``last``, reading only their pages."""
    return spark.read.parquet(path).where(F.col("doc_id").between(first, last)).select("doc_id", "token_ids")


def stored_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of each document's ids, read back from the files."""
    stored = spark.read.parquet(path)

    def run(batches):
        for batch in batches:
            lists = batch.column("token_ids")
            values, offsets = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sums, pa.int64())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"],
            )

    sums = stored.mapInArrow(run, SCHEMA.replace("token_ids array<int>", "ids_crc32 bigint"))
    return _with_start(sums, stored).select("doc_id", "start", "n_tokens", "ids_crc32")
