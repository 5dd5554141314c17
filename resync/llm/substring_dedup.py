"""Removal of repeated passages: windows of words that also start earlier in the corpus.

A window's minimiser is the smallest hash among its runs of ``SEED`` words.  Consecutive
windows with the same minimiser form one super-k-mer and travel as one packed string of words.
Equal windows share their minimiser, so each meets its equals in one bucket, where sorting the
words' numbers compares whole windows exactly.

* A minimiser found once in the corpus cannot belong to a repeated window.  Only hashes are
  counted for that; a bitmap of fixed size tells the tasks which minimisers recur.  False hits
  cost time, not correctness.
* Minimisers with very many super-k-mers have no bucket.  Each task reduces their windows to
  distinct ones first, and these meet one by one, grouped by their whole text.

Documents then get back where first windows start; every other window of a recurring minimiser
is a repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded, codes_of, owners, split_words, sums
from resync.llm.key_filter import KeyFilter, build_filters

WINDOW = 20
SEED = 10
#: Minimisers found more often than this are grouped window by window.
BUCKET_ROWS = 5000
#: Super-k-mers that a bucket task compares at once; whole buckets only.
CHUNK_ROWS = 40_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class SuperKmers:
    """Runs of windows with one minimiser: text, first word, number of windows, minimiser."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray
    times: np.ndarray  # how often the minimiser occurs in the run

    def where(self, chosen: np.ndarray) -> SuperKmers:
        return SuperKmers(*(getattr(self, name)[chosen] for name in self.__dataclass_fields__))


def super_kmers(codes: np.ndarray, offsets: np.ndarray, words: pa.Array,
                window: int = WINDOW, seed: int = SEED) -> SuperKmers:
    """The super-k-mers of a batch of texts, in order; ``start`` counts from the batch's first word."""
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
    runs = np.zeros(max(0, len(codes) - seed + 1), np.uint64)
    for k in range(seed):
        runs = (runs ^ (runs >> np.uint64(31))) * _MIX + hashes[k:k + len(runs)]
    runs = (runs ^ (runs >> np.uint64(29))) * _MIX
    least, size, spread = runs, 1, window - seed + 1
    while size < spread and len(least):
        step = min(size, spread - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    text = owners(offsets)
    first = np.flatnonzero(text[:len(least)] == text[window - 1:window - 1 + len(least)])
    key, of = least[first], text[first]
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (of[1:] != of[:-1])][:len(first)])
    start, windows = first[new], np.diff(np.r_[new, len(first)])
    ends = np.cumsum(windows + spread - 1)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - windows - spread + 1, windows + spread - 1)
    same = runs[np.repeat(start, windows + spread - 1) + within] == np.repeat(key[new], windows + spread - 1)
    return SuperKmers(of[new], start, windows, key[new], sums(same, np.r_[0, ends]))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def first_windows(codes: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Where each distinct window starts first, over strings in order; whole windows are compared.

    Numbers runs of 1, 2, 4, ... words so that equal runs have equal numbers.
    """
    number, size = codes, 1
    while size < window:
        step = min(size, window - size)
        pairs = number[:-step] * (int(number.max(initial=0)) + 1) + number[step:]
        number, size = np.unique(pairs, return_inverse=True)[1], size + step
    lengths = np.diff(offsets) - window + 1
    at = spans(offsets[:-1][lengths > 0], lengths[lengths > 0])
    return np.sort(at[np.unique(number[at], return_index=True)[1]])


@dataclass
class Recurring:
    """The minimisers that recur, and those that recur too often for a bucket."""

    any: KeyFilter
    often: KeyFilter


def find_recurring(slim: DataFrame, window: int, seed: int, bucket_rows: int) -> Recurring:
    """Count every minimiser of the corpus and mark those found twice or more."""

    def minimisers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            flat, offsets = split_words(batch.column("text"))
            found = super_kmers(*_coded(flat, offsets), window, seed)
            yield pa.record_batch({"key": found.key.view(np.int64), "times": found.times})

    counted = (slim.select("text").mapInArrow(minimisers, "key long, times long")
               .groupBy("key").agg(F.sum("times").alias("times")).where("times > 1"))
    return Recurring(*build_filters(counted, F.lit(True), F.col("times") > bucket_rows))


def _coded(flat: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    codes, words = codes_of(flat)
    return codes, offsets, words


def _packed(flat: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of words as strings, one space between words."""
    ends = np.r_[0, np.cumsum(lengths)].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), flat.take(pa.array(spans(starts, lengths)))), " ")


def _travellers(recurring: Recurring, window: int, seed: int, often: bool) -> Callable:
    """Packed super-k-mers of recurring minimisers or, for the frequent ones, single windows."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            flat, offsets = split_words(batch.column("text"))
            codes, _, words = _coded(flat, offsets)
            found = super_kmers(codes, offsets, words, window, seed)
            found = found.where(recurring.any.hit(found.key) & (recurring.often.hit(found.key) == often))
            if often:
                at = spans(found.start, found.windows)
                text = np.repeat(found.text, found.windows)
                order = np.lexsort((at, batch.column("version").to_numpy()[text], batch.column("doc").to_numpy()[text]))
                at, text = at[order], text[order]
                runs = spans(at, np.full(len(at), window))
                first = first_windows(codes[runs], np.arange(len(at) + 1) * window, window) // window
                at, text, lengths, key = at[first], text[first], np.full(len(first), window), np.zeros(len(first), np.int64)
            else:
                at, text, lengths, key = found.start, found.text, found.windows + window - 1, found.key.view(np.int64)
            yield pa.record_batch({
                "key": key, "doc": batch.column("doc").take(pa.array(text)),
                "version": batch.column("version").take(pa.array(text)),
                "start": at - offsets[text], "words": _packed(flat, at, lengths)})
    return pack


def _bucket_firsts(window: int) -> Callable:
    """Per bucket, the first start of every distinct window; runs of starts in one row."""

    def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_ROWS:
                table = pa.Table.from_batches(held)
                key = table["key"].to_numpy()
                cut = int(np.searchsorted(key, key[-1]))  # the last bucket may go on
                if cut:
                    yield table.slice(0, cut)
                    held = table.slice(cut).to_batches()
        if held:
            yield pa.Table.from_batches(held)

    def firsts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_buckets(batches):
            table = table.sort_by([("doc", "ascending"), ("version", "ascending"), ("start", "ascending")])
            strings, _ = codes_of(table["words"].combine_chunks())
            table = table.take(np.sort(np.unique(strings, return_index=True)[1]))  # copies add nothing
            flat, offsets = split_words(table["words"].combine_chunks())
            at = first_windows(codes_of(flat)[0], offsets, window)
            row = owners(offsets)[at]
            new = np.flatnonzero(np.r_[True, (np.diff(at) > 1) | (np.diff(row) > 0)][:len(at)])
            start = table["start"].to_numpy()[row] + at - offsets[row]
            yield pa.record_batch({
                "doc": table["doc"].combine_chunks().take(pa.array(row[new])),
                "version": table["version"].combine_chunks().take(pa.array(row[new])),
                "start": start[new], "windows": np.diff(np.r_[new, len(at)])})
    return firsts


def _cleaner(recurring: Recurring, window: int, seed: int) -> Callable:
    """Drop the words of all recurring windows but the first ones."""

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            flat, offsets = split_words(batch.column("text"))
            found = super_kmers(*_coded(flat, offsets), window, seed)
            found = found.where(recurring.any.hit(found.key))
            repeated = np.zeros(len(flat) + 1, np.int64)
            repeated[spans(found.start, found.windows)] = 1
            firsts = batch.column("firsts")
            owner = offsets[np.repeat(np.arange(len(firsts)), pc.list_value_length(firsts).fill_null(0))]
            runs = firsts.flatten()
            repeated[spans(runs.field("start").to_numpy() + owner, runs.field("windows").to_numpy())] = 0
            change = repeated[:len(flat)].copy()  # a window covers its word and the next ones
            change[window:] -= repeated[:len(flat)][:-window] if len(flat) > window else 0
            keep = np.cumsum(change) == 0
            kept = np.r_[0, np.cumsum(keep)]
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets) - np.diff(kept[offsets]),
                "kept_text": pc.binary_join(pa.ListArray.from_arrays(
                    pa.array(kept[offsets].astype(np.int32)), flat.filter(pa.array(keep))), " ")})
    return clean


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   seed: int = SEED, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per document: id, n_words, n_removed, kept_text (kept words, one space between).

    A word goes if a window of ``window`` words over it also starts earlier: in a document with
    a smaller id, or further up in the same one.  Ids are whole numbers; null comes first.  Null
    and short texts lose nothing.  Rows that repeat an id and text are one document and get the
    same result; different texts of one id are ordered by a hash.  Other columns are ignored.
    """
    slim = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.xxhash64(text_col).alias("version"))
    recurring = find_recurring(slim, window, seed, bucket_rows)
    shape = "key long, doc long, version long, start long, words string"
    place = F.struct("doc", "version", "start")
    bucketed = (slim.mapInArrow(_travellers(recurring, window, seed, False), shape)
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(_bucket_firsts(window), "doc long, version long, start long, windows long"))
    single = (slim.mapInArrow(_travellers(recurring, window, seed, True), shape)
              .groupBy("words").agg(F.min(place).alias("first")).select("first.*", F.lit(1).cast("long").alias("windows")))
    firsts = bucketed.union(single).groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "windows")).alias("firsts"))
    kind = slim.schema["id"].dataType.simpleString()
    return (slim.join(firsts, ["doc", "version"], "left").select("id", "text", "firsts")
            .mapInArrow(_cleaner(recurring, window, seed), f"id {kind}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))
