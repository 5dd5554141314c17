"""Language identification with a recurrent network that labels every byte.

The network learns from short slices of labelled documents.  To label a document, its whole
text is cut into sequences of ``LENGTH`` bytes; the probabilities of all positions are
averaged over the document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.llm import gru
from resync.llm.arrow_text import bounded

UNDETERMINED = "und"
#: At most this many slices, one per document, teach the network a language.
SLICES_PER_LANGUAGE = 3000
#: Parts in which a language's slices are ranked first, so that none is ranked whole in one task.
RANKING_PARTS = 64
#: Sequences computed at once.
WIDTH = 2048


@dataclass
class LanguageModel:
    languages: list[str]
    weights: gru.Weights


def sequences(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as byte sequences (position, sequence), which positions are real, whose each is."""
    text = text.fill_null("").cast(pa.large_string())
    lengths = pc.binary_length(text).to_numpy(zero_copy_only=False).astype(np.int64)
    content = np.frombuffer("".join(text.to_pylist()).encode(), np.uint8)
    pieces = -(-lengths // gru.LENGTH)
    owner = np.repeat(np.arange(len(text)), pieces)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = (np.cumsum(lengths) - lengths)[owner] + within * gru.LENGTH
    left = lengths[owner] - within * gru.LENGTH
    position = np.arange(gru.LENGTH)[:, None]
    real = position < left
    return np.where(real, content[np.minimum(start + position, len(content) - 1)]
                    if len(content) else 0, 0), real, owner


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          slices: int = SLICES_PER_LANGUAGE, steps: int = 300) -> LanguageModel:
    """A model of the languages named in ``lang_col``; rows without a language or a letter don't teach."""
    text = F.col(text_col)
    at = F.pmod(F.xxhash64(id_col), F.greatest(F.lit(1), F.length(text) - gru.LENGTH)).cast("int") + 1
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64(id_col), "text"))
    sample = (docs.select(id_col, F.col(lang_col).cast("string").alias("lang"),
                          F.substring(text, at, F.lit(gru.LENGTH)).alias("text"))
              .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .withColumn("part", F.pmod(F.xxhash64(id_col), F.lit(RANKING_PARTS)))
              .withColumn("rank", best("lang", "part")).where(F.col("rank") <= slices)
              .withColumn("rank", best("lang")).where(F.col("rank") <= slices)
              .select("lang", "text", "rank").toArrow().sort_by([("rank", "ascending"), ("lang", "ascending")]))
    languages = sorted(set(sample["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], {})
    x, real, owner = sequences(sample["text"].combine_chunks())
    number = {lang: i for i, lang in enumerate(languages)}
    label = np.array([number[lang] for lang in sample["lang"].to_pylist()])[owner]
    return LanguageModel(languages, gru.fit(x, label, real, len(languages), steps))


def pooled(model: LanguageModel, text: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text."""
    x, real, owner = sequences(text)
    total = np.zeros((len(text), len(model.languages)))
    for start in range(0, x.shape[1], WIDTH):
        part = slice(start, start + WIDTH)
        summed = np.einsum("tbl,tb->bl", gru.probabilities(model.weights, x[:, part]),
                           real[:, part].astype(np.float32))
        np.add.at(total, owner[part], summed)
    return total / np.maximum(1, total.sum(1, keepdims=True))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: id, lang_pred, score (the pooled probability of that language).

    Null texts, texts without a letter, and all texts if the model has no language, are
    ``und`` with score 0.  The prediction depends on the text alone.
    """
    slim = docs.select(F.col(id_col), F.col(text_col).alias("_text"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in bounded(batches, "_text"):
            text = batch.column("_text")
            known = pc.match_substring_regex(text.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            known = known & bool(model.languages)
            best, score = np.full(len(text), len(model.languages)), np.zeros(len(text))
            if known.any():
                found = pooled(model, text.filter(pa.array(known)))
                best[known], score[known] = found.argmax(1), found.max(1)
            yield pa.record_batch({id_col: batch.column(0), "lang_pred": pa.array(names[best], pa.string()),
                                   "score": pa.array(np.minimum(score, 1.0))})

    kind = slim.schema[0].dataType.simpleString()
    return slim.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
