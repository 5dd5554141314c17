"""Token files: the ids of a corpus in document order, packed with Simple-8b.

A file is a Parquet file of segments.  Each segment holds some consecutive documents: their
ids and lengths, the coded words of all their tokens, the word at which each block of 1,024
tokens begins, and escaped numbers.  Files and segments are in ascending document order, and
Spark's committer makes a repeated task replace its own output.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resync.llm import simple8b
from resync.llm.arrow_text import bounded
from resync.llm.bpe import encode_texts

#: Text per segment, which bounds the memory of writing and reading tasks.
SEGMENT_BYTES = 8 << 20


def _segments(definition: str, end_id: int) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(bounded(batches, "text", SEGMENT_BYTES)):
            ids, lengths = encode_texts(definition, batch.column("text"), end_id)
            words, blocks, escaped = simple8b.encode(ids)
            yield pa.record_batch({
                "file": pa.array([part]), "segment": pa.array([number]),
                "docs": pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id")),
                "lengths": pa.array([lengths]),
                "n_tokens": pa.array([len(ids)]), "words": pa.array([words.astype("<u8").tobytes()]),
                "blocks": pa.array([blocks.astype(np.int64)]),
                "escaped": pa.array([escaped.astype("<u8").tobytes()])})
    return write


def write_tokens(docs: DataFrame, definition: str, path: str, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every whole text, add ``end_id`` to each, and write the files to a new folder.

    Null and blank texts consist of the end id alone.  Null document ids come first; rows that
    repeat an id stay together in no fixed order.  An empty table makes a folder without
    segments.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    (slim.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_segments(definition, end_id),
                 f"file long, segment long, docs array<{kind}>, lengths array<long>, n_tokens long, "
                 "words binary, blocks array<long>, escaped binary")
     .write.option("compression", "zstd").parquet(path))


def _decoded(segments: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray]]:
    """Per segment: doc_id, start and n_tokens of its documents, all its tokens, where each document ends."""
    for batch in segments:
        for row in batch.to_pylist():
            ids = simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escaped"], "<u8"))
            lengths = np.array(row["lengths"])
            ends = np.cumsum(lengths)
            yield {"doc_id": pa.array(row["docs"], batch.schema.field("docs").type.value_type),
                   "start": pa.array(row["start"] + ends - lengths), "n_tokens": pa.array(lengths)}, ids, ends


def _with_ids(segments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found, ids, ends in _decoded(segments):
        offsets = pa.array(np.append(0, ends).astype(np.int32))
        yield pa.record_batch(found | {"ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int64))})


def _with_crc32(segments: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for found, ids, ends in _decoded(segments):
        sums = [zlib.crc32(part.tobytes()) for part in np.split(ids.astype("<u4"), ends[:-1])]
        yield pa.record_batch(found | {"ids_crc32": pa.array(sums, pa.int64())})


def _placed(spark: SparkSession, path: str) -> tuple[DataFrame, str]:
    """All segments with the number of tokens before each, and the type of document ids."""
    segments = spark.read.parquet(path)
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("file").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    files = (segments.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row per file
             .select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    starts = (segments.select("file", "segment", "n_tokens").join(files, "file")
              .select("file", "segment", (F.col("before") + F.coalesce(F.sum("n_tokens").over(in_file), F.lit(0)))
                      .alias("start")))
    kind = segments.schema["docs"].dataType.elementType.simpleString()
    return segments.join(starts, ["file", "segment"]).select(
        "docs", "lengths", "words", "escaped", "start"), kind


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before it), n_tokens, ids."""
    segments, kind = _placed(spark, path)
    return segments.mapInArrow(_with_ids, f"doc_id {kind}, start long, n_tokens long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_tokens`, with the CRC-32 of the ids as 32-bit little-endian numbers instead."""
    segments, kind = _placed(spark, path)
    return segments.mapInArrow(_with_crc32, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")
