"""Product codes for vectors: each part of a vector becomes the number of a codebook entry.

Codebooks start from the first vectors and are refined by averaging, all in whole numbers, so
every run gives the same codes.  Nearest entries are found with pivots: the distance of each
part to a few fixed points is computed once and kept.  In each round, the entries' distances to
the same points bound from below how far an entry can be from a part, as the two differ by no
more than that.  Entries are tried in the order of these bounds, and none whose bound exceeds
the best distance is tried at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.llm.staging import stage

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
PIVOTS = 4
#: Whole numbers are held within this, so that sums of squares fit 64 bits.
MOST = 1 << 26
#: Vectors compared at once, which bounds the table of lower bounds.
SLICE = 4096
#: Far more than rounding can add to a distance, far less than distances of whole numbers differ by.
SLACK = 1e-6


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """floor(256 * x) of each component, at most ``MOST`` from 0."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -MOST, MOST).astype(np.int64)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def choose_pivots(entries: np.ndarray) -> np.ndarray:
    """Entries far from each other: the first, then always the one farthest from those chosen."""
    chosen = [0]
    while len(chosen) < PIVOTS:
        chosen.append(int(np.min([squares(entries, entries[i]) for i in chosen], 0).argmax()))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry, the lower number on ties."""
    bounds = np.zeros((len(parts), len(entries)))
    for i, pivot in enumerate(pivots):
        np.maximum(bounds, np.abs(to_pivots[:, i:i + 1] - np.sqrt(squares(entries, pivot))), out=bounds)
    code, best = np.zeros(len(parts), np.int64), np.full(len(parts), np.iinfo(np.int64).max)
    rows = np.arange(len(parts))
    while len(rows):
        entry = bounds.argmin(1)
        near = bounds[np.arange(len(rows)), entry] <= np.sqrt(best[rows]) * (1 + SLACK) + SLACK
        rows, bounds, entry = rows[near], bounds[near], entry[near]
        found = squares(parts[rows], entries[entry])
        better = (found < best[rows]) | (found == best[rows]) & (entry < code[rows])
        code[rows[better]], best[rows[better]] = entry[better], found[better]
        bounds[np.arange(len(rows)), entry] = np.inf
    return code, best


@dataclass
class Codebooks:
    """Entries (part, entry, component) and the fixed pivots (part, pivot, component)."""

    entries: np.ndarray
    pivots: np.ndarray

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Slices of a staged batch: rows, vectors (row, part, component), codes and squared distances (row, part)."""
        for start in range(0, batch.num_rows, SLICE):
            rows = batch.slice(start, SLICE)
            vectors = _matrix(rows.column("parts")).reshape(rows.num_rows, PARTS, -1)
            to_pivots = _matrix(rows.column("to_pivots")).reshape(rows.num_rows, PARTS, -1)
            found = [nearest(vectors[:, j], to_pivots[:, j], self.entries[j], self.pivots[j]) for j in range(PARTS)]
            yield rows, vectors, *(np.stack(values, 1) for values in zip(*found))

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _prepare(pivots: np.ndarray) -> Callable:
    """Vectors as whole numbers, with the distance of each part to each pivot."""
    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, SLICE) for i in range(0, batch.num_rows, SLICE)):
                vectors = whole_numbers(_matrix(rows.column("vector")))
                parts = vectors.reshape(len(vectors), PARTS, 1, -1)
                to_pivots = np.sqrt(squares(parts, pivots)).reshape(len(vectors), -1)
                yield pa.record_batch({
                    "id": rows.column("id"), "label": rows.column("label"),
                    "parts": _lists(vectors.astype(np.int32)), "to_pivots": _lists(to_pivots)})
    return prepare


def _lists(matrix: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel()))


def _sums(books: Codebooks) -> Callable:
    """Per task, how many parts each entry has and their sums."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, width = books.entries.shape
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, vectors, codes, _ in books.assign(batch):
                of = (codes + np.arange(parts) * entries).ravel()
                np.add.at(sums, of, vectors.reshape(-1, width))
                counts += np.bincount(of, minlength=len(counts))
        yield pa.record_batch({"entry": np.arange(len(counts)), "n": counts, "sums": _lists(sums)})
    return add


def refine(books: Codebooks, vectors: DataFrame) -> Codebooks:
    """Replace each entry by the mean of the parts nearest to it, rounded down; unused ones stay."""
    width = books.entries.shape[2]
    entries = books.entries.reshape(-1, width).copy()
    found = vectors.mapInArrow(_sums(books), "entry long, n long, sums array<long>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    for row in found.where("n > 0").collect():  # one row per entry
        entries[row.entry] = np.array(row.sums) // row.n
    return Codebooks(entries.reshape(books.entries.shape), books.pivots)


def _codes(books: Codebooks) -> Callable:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, codes, distances in books.assign(batch):
                text = codes.astype(np.uint8).tobytes().hex()
                yield pa.record_batch({
                    "id": rows.column("id"), "label": rows.column("label"),
                    "code": pa.array([text[i:i + 2 * PARTS] for i in range(0, len(text), 2 * PARTS)], pa.string()),
                    "error": distances.sum(1)})
    return encode


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has finite components only, and as many as ``PARTS`` divides."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & (F.size(vector_col) % PARTS == 0) & finite)


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, code, error, label_error, codebooks_sha256.

    ``code`` has two hex digits for each of the 16 parts, ``error`` is the squared distance of
    the vector to what the code stands for, in units of 1/256, and ``label_error`` its sum over
    the vectors with the same label.

    Vectors that are null or empty or hold nulls or values that aren't finite are left out, and
    so are those that can't be cut into 16 parts or are not as long as the one with the smallest
    id.  Components beyond 2**18 count as that.  Repeated rows count as vectors of their own,
    null ids come after all others, and null labels are one label.  With fewer than 64 vectors,
    codebooks are smaller.  Other columns are ignored; an empty table gives no rows.
    """
    slim = usable_vectors(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"),
                                         F.col(label_col).alias("label")), "vector")
    ids, labels = (slim.schema[c].dataType.simpleString() for c in ("id", "label"))
    first = slim.orderBy(F.asc_nulls_last("id"), "vector").limit(1).select(F.size("vector").alias("n")).first()
    width = first.n if first else PARTS
    slim = slim.where(F.size("vector") == width)
    start = slim.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").collect()
    entries = whole_numbers(np.array([row.vector for row in start] or [[0.0] * width]))
    entries = np.ascontiguousarray(entries.reshape(len(entries), PARTS, -1).swapaxes(0, 1))
    books = Codebooks(entries, np.stack([choose_pivots(part) for part in entries]))
    staged = stage(slim.mapInArrow(_prepare(books.pivots), f"id {ids}, label {labels}, parts array<int>, to_pivots array<double>"),
                   "vector-parts")
    for _ in range(ROUNDS):
        books = refine(books, staged)
    coded = stage(staged.select("id", "label", "parts", "to_pivots").mapInArrow(
        _codes(books), f"id {ids}, label {labels}, code string, error long"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
