"""Packing documents into training sequences by a plan over their lengths.

Documents are cut into full windows and a rest.  How the rests share windows is planned on
their histogram alone, which has a bin per length whatever the corpus:

1. list the shallow combinations of lengths that fill a window exactly.  Windows are the
   sequence length and its halves, quarters and so on, which fit into sequences without gaps;
2. find how often to repeat each combination, by non-negative least squares against the
   histogram, and round;
3. lay what is left end to end, so that each sequence is filled before the next begins.

The plan says where the n-th document of each length goes, so documents only need their number
among those of their length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded
from resync.llm.bpe import BLOCK_BYTES, encode_texts, pack_numbers, unpack_numbers
from resync.llm.staging import stage

SEQUENCE_TOKENS = 2048
SMALLEST_WINDOW = 32
STEPS = 100
#: Parts in which documents of one length are numbered, so that no task has to number them all.
CELLS = 256
_RANK_BITS = 40


def combinations(window: int, counts: np.ndarray) -> np.ndarray:
    """Up to three lengths that occur and fill ``window``, two of three being equal; 0 is none."""
    first, second = np.nonzero(np.tri(window + 1, dtype=bool))
    third = window - first - second
    real = np.append(True, counts[1:] > 0)
    fit = (third >= 0) & (third <= second) & ((third == 0) | (first == second) | (second == third))
    lengths = np.stack([first[fit], second[fit], third[fit]])
    return lengths[:, real[lengths].all(0)]


def repeat_counts(lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each combination so that together they use up ``counts``.

    Non-negative least squares by multiplicative steps, each length weighted by its tokens.
    """
    weights = np.arange(len(counts), dtype=float)
    repeats = np.where(lengths > 0, counts[lengths], np.inf).min(0) / len(counts)
    wanted = (weights * counts)[lengths].sum(0)
    for _ in range(STEPS):
        used = np.bincount(lengths.ravel(), np.tile(repeats, 3), len(counts))
        repeats = repeats * wanted / np.maximum(1e-12, (weights * used)[lengths].sum(0))
    return repeats


@dataclass
class Plan:
    """Places in the row of all sequences, as runs of documents of one length.

    A run begins with document ``first`` of its length, at ``place``; the next ones follow
    ``step`` tokens apart.  ``keys`` orders runs by length and first document.
    """

    keys: np.ndarray
    first: np.ndarray
    place: np.ndarray
    step: np.ndarray

    def places(self, length: np.ndarray, number: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.keys, (length << _RANK_BITS) + number, "right") - 1
        return self.place[run] + (number - self.first[run]) * self.step[run]


def plan_sequences(counts: np.ndarray) -> Plan:
    """The plan for ``counts[n]`` pieces of n tokens; the last index is the sequence length."""
    size = len(counts) - 1
    left, taken, end = counts.copy(), np.zeros_like(counts), 0
    runs: list[tuple[int, int, int, int]] = []

    def put(length: int, times: int, place: int, step: int) -> None:
        runs.append((length, taken[length], place, step))
        taken[length] += times
        left[length] -= times

    put(size, counts[size], 0, size)
    end += counts[size] * size
    windows = [w for w in (size >> k for k in range(size.bit_length())) if w >= SMALLEST_WINDOW]
    found = [combinations(w, left) for w in windows]
    lengths = np.concatenate(found, 1)
    # Rounding the running total keeps small shares from vanishing together.
    repeats = np.diff(np.rint(np.cumsum(repeat_counts(lengths, left.astype(float)))).astype(np.int64), prepend=0)
    window_of = np.repeat(windows, [f.shape[1] for f in found])
    for i in np.flatnonzero(repeats):
        parts = [int(n) for n in lengths[:, i] if n]
        times = min(repeats[i], *(left[n] // parts.count(n) for n in parts))
        place = end
        for n in parts if times else []:
            put(n, times, place, window_of[i])
            place += n
        end += times * window_of[i]
    for n in np.flatnonzero(left)[::-1]:
        place, times = end, left[n]
        end += times * n
        put(n, times, place, n)
    length, first, place, step = np.array(sorted(runs), np.int64).T
    return Plan((length << _RANK_BITS) + first, first, place, step)


def _encode(definition: str, end_id: int) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(bounded(batches, "text", BLOCK_BYTES)):
            ids, lengths = encode_texts(definition, batch.column("text"), end_id)
            yield pa.record_batch({
                "block": pa.array([part + number]), "docs": pa.ListArray.from_arrays([0, batch.num_rows], batch.column("id")),
                "lengths": pa.array([lengths]), "ids": pa.array([pack_numbers(ids)], pa.binary())})
    return encode


def numbered_pieces(blocks: DataFrame, size: int) -> tuple[DataFrame, np.ndarray]:
    """Full windows and rests of all documents, numbered among those of their length; the histogram.

    Columns: block, doc (its place in the block), start, length, number.
    """
    pieces = (blocks.select("block", F.posexplode("lengths").alias("doc", "tokens"))
              .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(size).cast("long"))).alias("start"))
              .select("block", "doc", "start", F.least(F.lit(size), F.col("tokens") - F.col("start")).alias("length"))
              .withColumn("cell", F.pmod(F.xxhash64("block", "doc", "start"), F.lit(CELLS))))
    counts = stage(pieces.groupBy("length", "cell").agg(F.count(F.lit(1)).alias("n")), "pack-counts")
    histogram = np.zeros(size + 1, np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    earlier = Window.partitionBy("length").orderBy("cell")
    before = counts.select("length", "cell", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "cell").orderBy("block", "doc", "start"))
    return (pieces.withColumn("within", within).join(before, ["length", "cell"])
            .select("block", "doc", "start", "length", (F.col("before") + F.col("within") - 1).alias("number"))), histogram


def _cut(plan: Plan, size: int) -> Callable:
    """Places the pieces of one block, and cuts those that cross into the next sequence."""
    def cut(pieces: pa.Table, blocks: pa.Table) -> pa.Table:
        doc, start, length, number = (pieces[c].to_numpy().astype(np.int64) for c in ("doc", "start", "length", "number"))
        place = plan.places(length, number)
        inside = np.minimum(length, size - place % size)
        over = inside < length
        doc, start = np.append(doc, doc[over]), np.append(start, (start + inside)[over])
        place, length = np.append(place, (place + inside)[over]), np.append(inside, (length - inside)[over])
        order = np.lexsort((start, doc))
        doc, start, place, length = doc[order], start[order], place[order], length[order]
        tokens = blocks["lengths"][0].values.to_numpy()
        ids = unpack_numbers(blocks["ids"][0].as_py(), tokens.sum()).astype("<u4")
        ends = np.append(0, np.cumsum(4 * length)).astype(np.int32)  # in order, pieces cover all ids
        return pa.table({
            "doc_id": blocks["docs"][0].values.take(pa.array(doc)), "start": start, "length": length,
            "doc_tokens": tokens[doc], "sequence_id": place // size, "offset": place % size,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)])})
    return cut


def pack_documents(docs: DataFrame, definition: str, end_id: int, size: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, doc_tokens, sequence_id, offset, ids.

    ``ids`` are the piece's token ids as 32-bit little-endian numbers; ``start`` is where it
    begins in its document of ``doc_tokens`` tokens, and ``offset`` where it lies in its
    sequence.  Each document ends with ``end_id``.  Every sequence holds ``size`` tokens (a
    power of two), without gaps; only the last can be shorter.

    Null and blank texts consist of the end id.  Rows with null or repeated ids are packed like
    any other; other columns are ignored, and an empty table gives no rows.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = slim.schema["id"].dataType.simpleString()
    blocks = stage(slim.mapInArrow(_encode(definition, end_id), f"block long, docs array<{kind}>, lengths array<long>, ids binary"),
                   "pack-tokens")
    pieces, histogram = numbered_pieces(blocks, size)
    return (pieces.withColumnRenamed("block", "of").groupBy("of").cogroup(blocks.groupBy("block"))
            .applyInArrow(_cut(plan_sequences(histogram), size), f"doc_id {kind}, start long, length long, "
                          "doc_tokens long, sequence_id long, offset long, ids binary")
            .withColumnRenamed("doc_id", id_col))


def sequences(pieces: DataFrame) -> DataFrame:
    """The sequences that pieces make up: sequence_id, n_tokens, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))  # at most one per token
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts")).select(
        "sequence_id", "n_tokens",
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"))
