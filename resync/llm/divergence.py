"""How the vocabulary of each source differs from that of its language and its other sources.

Terms are counted batch by batch (:mod:`resync.llm.terms`) and added up per language, source and
term.  Each source, and each language as a whole, then gives every term of the language a share
of 10**9, one occurrence added to all.  A divergence is a chi-square term of two such shares, in
whole numbers throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded, codes_of
from resync.llm.staging import stage
from resync.llm.terms import count_terms

MIN_DOCUMENTS = 3
TOP_TERMS = 200
BATCH_BYTES = 16 << 20
#: Cells of the tables that compare sources at once, which bounds their memory.
TABLE_CELLS = 1 << 20


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term by language and source.

    Each source also has one empty term without any, so that sources without terms aren't lost.
    """
    for batch in bounded(batches, "text", BATCH_BYTES):
        langs, sources = (codes_of(batch.column(c)) for c in ("lang", "source"))
        pairs, group = np.unique(langs[0] * len(sources[1]) + sources[0], return_inverse=True)
        lang, source = (names.take(pa.array(codes)) for names, codes in (
            (langs[1], pairs // len(sources[1])), (sources[1], pairs % len(sources[1]))))
        none = np.zeros(len(pairs), np.int64)
        for of, terms, n, docs in [(np.arange(len(pairs)), pa.array([""] * len(pairs)), none, none),
                                   *count_terms(batch.column("text"), group)]:
            yield pa.record_batch({"lang": lang.take(pa.array(of)), "source": source.take(pa.array(of)),
                                   "term": terms, "n": n.astype(np.int64), "docs": docs.astype(np.int64)})


def term_table(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """One row per language and kept term, with the sources that have it and their counts.

    ``docs`` has text, lang and source.  The empty term lists all sources of a language.
    """
    counted = (docs.mapInArrow(_counts, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term")  # serves both steps
               .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    return stage(counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("found"))
        .where((F.col("docs") >= min_documents) | (F.col("term") == ""))
        .select("lang", "term", F.col("found.source").alias("sources"), F.col("found.n").alias("counts")), "divergence-terms")


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total), three digits at a time so that large counts fit."""
    found = np.zeros_like(count)
    for _ in range(3):
        count = count * 1000
        found = found * 1000 + count // total
        count = count % total
    return found + 1


@dataclass
class Language:
    """Totals of one language, and what a task has compared of it so far."""

    sources: pa.Array
    totals: np.ndarray      # occurrences of kept terms by source
    terms: int
    pairs: np.ndarray = field(init=False)
    best: list[tuple[np.ndarray, pa.Array]] = field(init=False)  # per source, values and terms

    def __post_init__(self) -> None:
        self.pairs = np.zeros((len(self.sources),) * 2, np.int64)
        self.best = [(np.zeros(0, np.int64), pa.array([], pa.string()))] * len(self.sources)

    def add(self, terms: pa.Array, counts: np.ndarray, top: int) -> None:
        """Compare all sources on some terms; ``counts`` has a row per term and a column per source."""
        own = shares(counts + 1, self.totals + self.terms)
        whole = shares(counts.sum(1) + 1, self.totals.sum(keepdims=True) + self.terms)[:, None]
        values = np.where((counts > 0) & (own > whole), (own - whole) ** 2 // whole, -1)
        for i in range(len(self.sources)):
            self.pairs[i] += ((own[:, i:i + 1] - own) ** 2 // own).sum(0)
            mine = np.flatnonzero(values[:, i] >= 0)
            value = np.append(self.best[i][0], values[mine, i])
            names = pa.concat_arrays([self.best[i][1], terms.take(pa.array(mine))])
            order = pc.sort_indices(pa.table({"value": value, "term": names}), sort_keys=[
                ("value", "descending"), ("term", "ascending")])[:top]
            self.best[i] = value[order.to_numpy()], names.take(order)


def _compare(known: dict[str, tuple[list[str], list[int], int]], top: int) -> Callable:
    """Per task: summed differences of each two sources, and each source's most unusual terms."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = {lang: Language(pa.array(sources), np.array(totals), terms)
                     for lang, (sources, totals, terms) in known.items()}
        for batch in batches:
            codes, names = codes_of(batch.column("lang"))
            for code, lang in enumerate(names.to_pylist()):
                language = languages[lang]
                part = batch.filter(pa.array(codes == code))
                step = max(1, TABLE_CELLS // len(language.sources))
                for rows in (part.slice(i, step) for i in range(0, part.num_rows, step)):
                    counts = np.zeros((rows.num_rows, len(language.sources)), np.int64)
                    of = pc.list_parent_indices(rows.column("sources")).to_numpy()
                    source = pc.index_in(rows.column("sources").flatten(), language.sources).to_numpy()
                    counts[of, source] = rows.column("counts").flatten().to_numpy()
                    language.add(rows.column("term"), counts, top)
        for lang, language in languages.items():
            for i, source in enumerate(language.sources.to_pylist()):
                for part, items, values in (("pair", language.sources, language.pairs[i]),
                                            ("term", language.best[i][1], language.best[i][0])):
                    yield pa.record_batch({"lang": pa.repeat(lang, len(items)), "source": pa.repeat(source, len(items)),
                                           "part": pa.repeat(part, len(items)), "item": items, "value": values})
    return compare


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """What sets each source apart: lang, source, part, item, value, rank.

    Part ``pair`` ranks the other sources of the language by how much they differ, over all
    terms that at least ``min_documents`` of the language's documents have; part ``term`` ranks
    the ``top`` terms that the source uses more than its language does.  Ties go by item.

    Null texts, languages and sources count as empty ones.  Repeated rows are documents of their
    own; other columns are ignored.  A language without kept terms has differences of 0, and an
    empty table gives no rows.  The driver sees one row per language and source, while the result
    has one for each two of them.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
             for c, name in ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))]
    terms = term_table(docs.select(*named), min_documents)
    kept = {r.lang: r.n for r in terms.where("term <> ''").groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    totals = (terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
              .groupBy("lang", "of.sources").agg(F.sum("of.counts").alias("n")))
    known = {r.lang: ([s.source for s in r.found], [s.n for s in r.found], kept.get(r.lang, 0))
             for r in totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct(F.col("sources").alias("source"), "n"))).alias("found")).collect()}
    compared = stage(terms.where("term <> ''").mapInArrow(
        _compare(known, top), "lang string, source string, part string, item string, value long"), "divergence-parts")
    sources = terms.where("term = ''").select("lang", F.explode("sources").alias("source"))
    pairs = (sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source <> item")
             .join(compared.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")),
                   ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return (pairs.withColumn("rank", ranks)
            .unionByName(compared.where("part = 'term'").withColumn("rank", ranks).where(F.col("rank") <= top)))
