"""Quality rules: plain text counts plus a logistic regression on hashed n-grams.

The model sees word unigrams, word bigrams and character n-grams, hashed into one weight
table.  It is trained on labelled rows, and its scores are turned into probabilities on
labelled rows that training did not see.  Documents are then scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded, codes_of, owners, split_words, sums
from resync.llm.staging import stage

BIN_BITS = 18
CHAR_GRAMS = (2, 3, 4)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_PROBABILITY = 0.5
#: Bounds of the labelled documents that train and calibrate the model.
MAX_LABELLED = 4000
LONGEST_TEXT = 1 << 16
MAX_CHARS = 12 << 20
#: Texts that a training step takes at once.
PART_TEXTS = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _bins(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(29))) * _MIX >> np.uint64(64 - BIN_BITS)).astype(np.int64)


def _char_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the character n-grams of each (distinct) word with its edges; which word each is of."""
    marked = pc.binary_join_element_wise("\x02", words, "\x03", "")
    lengths = pc.utf8_length(marked).to_numpy(zero_copy_only=False)
    chars = np.frombuffer("".join(marked.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    word = np.repeat(np.arange(len(lengths)), lengths)
    found, of = [], []
    for n in CHAR_GRAMS:
        hashes = np.full(max(0, len(chars) - n + 1), n, np.uint64)
        for k in range(n):
            hashes = hashes * _MIX + chars[k:k + len(hashes)]
        inside = left[:len(hashes)] >= n
        found.append(_bins(hashes[inside]))
        of.append(word[:len(hashes)][inside])
    return np.concatenate(found), np.concatenate(of)


@dataclass
class Grams:
    """Hashed n-grams of a batch of texts, kept by distinct word where they can be."""

    codes: np.ndarray       # distinct word at each position
    offsets: np.ndarray     # where each text's words start
    word_bins: np.ndarray   # per distinct word
    pair_bins: np.ndarray   # per position: this word and the next; the text's last word has -1
    char_bins: np.ndarray
    char_word: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, offsets: np.ndarray, words: pa.Array) -> Grams:
        hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
        at = hashes[codes]
        pairs = np.full(len(codes), -1, np.int64)
        pairs[:-1] = _bins(at[:-1] * _MIX + at[1:])
        pairs[offsets[1:][np.diff(offsets) > 0] - 1] = -1
        return cls(codes, offsets, _bins(hashes), pairs, *_char_grams(words))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Per text: mean weight of its words and pairs, plus mean weight of its characters' n-grams."""
        n = len(self.word_bins)
        char_sum = np.bincount(self.char_word, weights[self.char_bins], n)
        char_n = np.bincount(self.char_word, minlength=n)
        words = weights[self.word_bins][self.codes] + np.where(
            self.pair_bins < 0, 0, weights[self.pair_bins])
        return (sums(words, self.offsets) / np.maximum(1, np.diff(self.offsets))
                + sums(char_sum[self.codes], self.offsets)
                / np.maximum(1, sums(char_n[self.codes], self.offsets)))

    def sparse(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text: its bins and their shares, such that ``scores`` is their weighted sum."""
        order = np.argsort(self.char_word, kind="stable")
        bins = self.char_bins[order]
        starts = np.searchsorted(self.char_word[order], np.arange(len(self.word_bins) + 1))
        for a, b in zip(self.offsets[:-1], self.offsets[1:]):
            codes, pairs = self.codes[a:b], self.pair_bins[a:b]
            chars = np.concatenate([bins[starts[c]:starts[c + 1]] for c in codes] or [bins[:0]])
            total = (np.bincount(self.word_bins[codes], minlength=1 << BIN_BITS)
                     + np.bincount(pairs[pairs >= 0], minlength=1 << BIN_BITS)) / max(1, b - a)
            total += np.bincount(chars, minlength=1 << BIN_BITS) / max(1, len(chars))
            used = np.flatnonzero(total)
            yield used, total[used].astype(np.float32)


def text_counts(text: pa.Array) -> tuple[dict[str, np.ndarray], Grams]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text; its n-grams."""
    flat, offsets = split_words(text)
    codes, words = codes_of(flat)
    per_word = lambda values: sums(values.to_numpy(zero_copy_only=False).astype(np.int64)[codes], offsets)
    return {
        "n_words": np.diff(offsets),
        "word_chars": per_word(pc.utf8_length(words)),
        "n_symbols": per_word(pc.count_substring_regex(words, "[#*$%&|<>]")),
        "n_dup_lines": repeated_lines(text),
        "n_repeat_words": repeated_words(codes, offsets, len(words)),
    }, Grams.of(codes, offsets, words)


def repeated_lines(text: pa.Array) -> np.ndarray:
    """Per text, the lines that hold a word and equal an earlier line."""
    parts = pc.split_pattern(text.fill_null(""), "\n")
    codes, lines = codes_of(parts.flatten())
    text_of = owners(parts.offsets.to_numpy().astype(np.int64))
    worded = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    first = np.unique(text_of[worded] * (len(lines) + 1) + codes[worded]) // (len(lines) + 1)
    n = len(text)
    return np.bincount(text_of[worded], minlength=n) - np.bincount(first, minlength=n)


def repeated_words(codes: np.ndarray, offsets: np.ndarray, distinct: int) -> np.ndarray:
    """Per text, the words inside some 3-word window that the text holds twice or more."""
    covered = np.zeros(len(codes), bool)
    if len(codes) >= 3:
        text_of = owners(offsets)
        whole = np.flatnonzero(text_of[:-2] == text_of[2:])
        _, pair = np.unique(codes[whole] * distinct + codes[whole + 1], return_inverse=True)
        _, window = np.unique(pair * distinct + codes[whole + 2], return_inverse=True)
        _, at, times = np.unique(text_of[whole] * (len(codes) + 1) + window,
                                 return_inverse=True, return_counts=True)
        for k in range(3):
            covered[whole[times[at] > 1] + k] = True
    return sums(covered, offsets)


@dataclass
class QualityModel:
    """Weights per bin; ``probability`` = logistic(slope * score + intercept)."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, grams: Grams) -> np.ndarray:
        return _logistic(self.slope * grams.scores(self.weights) + self.intercept)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Examples:
    """Labelled texts as shares of hashed n-grams: text i has those from ``starts[i]`` on."""

    label: np.ndarray
    starts: np.ndarray
    bins: np.ndarray
    shares: np.ndarray

    def parts(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Texts in small runs: which texts, their n-grams, and which text each n-gram is of."""
        for first in range(0, len(self.label), PART_TEXTS):
            texts = slice(first, min(first + PART_TEXTS, len(self.label)))
            starts = self.starts[texts.start:texts.stop + 1]
            yield texts, slice(starts[0], starts[-1]), owners(starts)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(of, self.shares[grams] * weights[self.bins[grams]], texts.stop - texts.start)
                               for texts, grams, of in self.parts()])

    def gradient(self, error: np.ndarray) -> np.ndarray:
        return sum(np.bincount(self.bins[grams], self.shares[grams] * error[texts][of], 1 << BIN_BITS)
                   for texts, grams, of in self.parts())


def fit(rows: Examples, steps: int = 150) -> QualityModel:
    """Logistic regression on labelled texts; every fifth text of a label only calibrates.

    If those lack a label, as with fewer than five texts of one, all texts calibrate.  Without
    any text of one label there is nothing to tell apart, and every text gets probability 1.
    """
    weights, label = np.zeros(1 << BIN_BITS), rows.label.astype(float)
    if len(np.unique(label)) < 2:
        return QualityModel(weights, 0.0, 30.0)
    number = np.where(label > 0, np.cumsum(label), np.cumsum(1 - label))  # among those of its label
    held = number % 5 == 0
    learn = ~held
    balance = np.where(label > 0, 0.5 / label[learn].mean(), 0.5 / (1 - label[learn].mean())) * learn
    mean, square, bias = np.zeros_like(weights), np.zeros_like(weights), 0.0
    for step in range(1, steps + 1):
        error = (_logistic(rows.scores(weights) + bias) - label) * balance / learn.sum()
        gradient = rows.gradient(error) + 1e-7 * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= 0.3 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        bias -= error.sum()
    if len(np.unique(label[held])) < 2:
        held[:] = True
    return QualityModel(weights.astype(np.float32), *calibrate(rows.scores(weights)[held], label[held]))


def calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn scores into probabilities, by Newton steps.

    Labels are pulled slightly off 0 and 1, which keeps separable scores finite.
    """
    good = label.sum()
    target = np.where(label > 0, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    centre, width = score.mean(), score.std() + 1e-9
    x = np.stack([(score - centre) / width, np.ones(len(score))], 1)
    ab = np.zeros(2)
    for _ in range(50):
        p = _logistic(x @ ab)
        ab -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2),
                              x.T @ (p - target) + 1e-3 * ab)
    return ab[0] / width, ab[1] - ab[0] * centre / width


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> DataFrame:
    """Labelled texts that train the model: key, label, text.

    At most ``MAX_LABELLED`` labels are looked up, by a hash of their id.  Of their texts, those
    up to ``LONGEST_TEXT`` characters train until ``MAX_CHARS`` are reached, so the memory of
    training doesn't depend on how long texts are.
    """
    chosen = (labels.where(F.col(label_col).isNotNull())
              .select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64(id_col), "label").limit(MAX_LABELLED))
    rows = stage(docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col).select(
        F.xxhash64(id_col).alias("key"), "label", F.coalesce("text", F.lit("")).alias("text")).where(
        F.length("text") <= LONGEST_TEXT), "quality-texts")
    # One row per label looked up, so that a single task can add them up.
    so_far = F.sum("chars").over(Window.orderBy("key"))
    used = (rows.groupBy("key").agg(F.sum(F.length("text")).alias("chars"))
            .withColumn("so_far", so_far).where(F.col("so_far") <= MAX_CHARS).select("key"))
    return rows.join(used, "key", "left_semi")


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """A model from a bounded part of the labelled documents (:func:`training_texts`)."""
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = list(text_counts(batch.column("text"))[1].sparse())
            yield pa.record_batch({
                "key": batch.column("key"), "label": batch.column("label"),
                "bins": pa.array([b.astype(np.int32) for b, _ in found], pa.list_(pa.int32())),
                "shares": pa.array([s for _, s in found], pa.list_(pa.float32()))})

    table = (training_texts(docs, labels, id_col, text_col, label_col).orderBy("key", "label")
             .mapInArrow(features, "key long, label int, bins array<int>, shares array<float>").toArrow())
    whole = lambda name: pa.concat_arrays(table[name].chunks or [pa.array([], table.schema.field(name).type)])
    label, bins = whole("label").to_numpy(), whole("bins")
    table = table.drop_columns("bins")  # one copy of each column at a time
    shares = whole("shares")
    del table
    model = fit(Examples(label, bins.offsets.to_numpy().astype(np.int64), bins.values.to_numpy(), shares.values.to_numpy()))
    del bins, shares
    pa.default_memory_pool().release_unused()
    return model


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess(text: pa.Array, model: QualityModel, min_probability: float) -> dict[str, np.ndarray]:
    """All measures and verdicts of a batch of texts."""
    counts, grams = text_counts(text)
    failed = (counts["n_words"] < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
    probability = model.probability(grams)
    return counts | {"base_failed": failed, "probability": probability,
                     "kept": ~failed & (probability >= min_probability)}


def quality_report(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                   text_col: str = "text", min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: id, the counts, base_failed, probability, kept.

    Null and blank texts have no words and fail the base rule.  Repeated rows are judged
    alike; other columns are ignored.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "_text"):
            found = assess(batch.column("_text"), model, min_probability)
            yield pa.record_batch({id_col: batch.column(0)} | {k: pa.array(v) for k, v in found.items()})

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(report, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", base_failed boolean, probability double, kept boolean")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """The documents that :func:`quality_report` keeps, with all their columns."""
    return docs.mapInArrow(_filter(model, text_col, min_probability), docs.schema)


def _filter(model: QualityModel, text_col: str, min_probability: float) -> Callable:
    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_col):
            yield batch.filter(pa.array(assess(batch.column(text_col), model, min_probability)["kept"]))
    return keep
