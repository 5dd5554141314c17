"""Groups of documents whose word shingles overlap: an exact Jaccard join, size-aware.

Two sets with Jaccard similarity of at least t share at least ``t * size`` elements of each.
So, with elements ordered from rare to frequent, the first ``size - t * size + c`` elements of
both share c.  This gives every set its signatures:

* **small sets** enumerate all pairs (c = 2) of those elements, which hardly ever meet by
  chance but are many for larger sets;
* **large sets** enter the inverted list of each single element (c = 1), as do small sets
  that a large one could match.

The boundary is the size up to which the pairs cost no more than scanning lists.

Sets that meet in a signature are compared.  First each list is compared with one member, its
leader, which joins groups of near copies without comparing all of them with each other.  Then
all members of a list that are still in different groups are compared, long lists in numpy, so
that no rows are made of the pairs.  Sketches come first:
bits that say whether a set has an odd number of elements in each part of the hash range.  Two
sets differ in at least as many elements as their sketches differ in bits, so sketches alone
rule out most pairs.  Only sets of the other pairs are made again from their texts and moved.
Any link that this leaves out lies inside a group, so groups are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resync.llm.arrow_text import bounded, codes_of, split_words
from resync.llm.key_filter import KeyFilter, build_filters
from resync.llm.staging import stage
from resync.plans.components import components

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Cells of the table that estimates how frequent an element is.
CELL_BITS = 24
LEVELS_PER_DOUBLING = 8
#: 64-bit words in the short sketch of any set; a long one has about a bit for each element.
SKETCH_WORDS = 16
#: Rounds in which lists are compared with a leader only.
LEADER_ROUNDS = 2
#: Up to this many members, a list is joined with itself.
SHORT_LIST = 16
#: Members on each side when longer lists are compared.
TILE = 1024
#: Text whose sets a task makes at a time: its words and their hashes take many times as much memory.
SLICE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_NO_ID = -(1 << 63)


def shingle_sets(text: pa.Array, size: int) -> list[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct shingles of ``size`` lower-cased words.

    A text with fewer words has its whole sequence as the only one; one without words has none.
    """
    flat, offsets = split_words(pc.ascii_lower(text.fill_null("")))
    codes, words = codes_of(flat)
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[codes]
    runs = np.zeros(max(0, len(codes) - size + 1), np.uint64)
    for k in range(size):
        runs = _mixed(runs, hashes[k:k + len(runs)])
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            sets.append(np.unique(runs[start:end - size + 1]))
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for word in hashes[start:end]:
                whole = _mixed(whole, word)
            sets.append(whole)
    return sets


def _mixed(state: np.ndarray, more: np.ndarray | np.uint64) -> np.ndarray:
    state = (state ^ (state >> np.uint64(31))) * _MIX + more
    return (state ^ (state >> np.uint64(29))) * _MIX


def needed(size: int, percent: int) -> int:
    """Elements that a set must share with any set it is linked to."""
    return -(-size * percent // 100)


@dataclass
class Signer:
    """Makes the signatures of sets; ``levels`` has how frequent the elements of a cell are."""

    levels: np.ndarray
    boundary: int
    percent: int

    def __getstate__(self) -> dict:
        return self.__dict__ | {"levels": pa.compress(pa.py_buffer(self.levels), "zstd", asbytes=True)}

    def __setstate__(self, state: dict) -> None:
        levels = np.frombuffer(pa.decompress(state["levels"], 1 << CELL_BITS, "zstd"), np.uint8)
        self.__dict__.update(state | {"levels": levels})

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        size = len(elements)
        spare = size - needed(size, self.percent)
        if not spare and size * 100 < (size + 1) * self.percent:
            return elements[:0]  # only an equal set is near enough
        order = np.lexsort((elements, self.levels[elements >> np.uint64(64 - CELL_BITS)]))
        rare = elements[order[:spare + 2]]
        found = []
        if size <= self.boundary:
            first, second = np.triu_indices(len(rare), 1)
            found.append(_mixed(_mixed(np.full(len(first), 2, np.uint64), rare[first]), rare[second]))
        if size * 100 > self.boundary * self.percent:
            found.append(rare[:spare + 1])
        return np.concatenate(found)


def choose_boundary(levels: np.ndarray, percent: int) -> int:
    """The largest size whose pairs cost no more rows than its list entries cost comparisons.

    An entry costs itself and the sets it meets: the mean length of a rare element's list,
    which follows from how much the cells vary beyond chance.  Cells of frequent elements are
    left out, as signatures avoid them.
    """
    cells = 2 ** (levels[::16] / LEVELS_PER_DOUBLING) - 1  # evenly spread by hash, so any part shows how they vary
    rare = cells[cells <= np.quantile(cells, 0.99)]
    meets = 1 + max(1.0, rare.var() / max(rare.mean(), 1e-9))
    size = 1
    while True:
        spare = size + 1 - needed(size + 1, percent)
        if (spare + 2) * (spare + 1) / 2 > (spare + 1) * meets:
            return size
        size += 1


def sketches(sets: list[np.ndarray], words: np.ndarray) -> pa.ListArray:
    """Per set, whether it has an odd number of elements in each part of the hash range, as bits.

    ``words`` says how many 64-bit words each set gets, a power of two.
    """
    sizes, starts = list(map(len, sets)), np.cumsum([0, *words])
    part = np.concatenate(sets).view(np.int64) & (np.repeat(words * 64, sizes) - 1)
    counts = np.zeros(starts[-1] * 64, np.uint8)  # they may wrap, which leaves them odd or even
    np.add.at(counts, part + np.repeat(starts[:-1] * 64, sizes), np.uint8(1))
    return pa.ListArray.from_arrays(starts.astype(np.int32), np.packbits(counts & 1).view(np.int64))


def long_sketch_words(sizes: np.ndarray) -> np.ndarray:
    """Words of a sketch with one to two bits for each element."""
    return 1 << np.ceil(np.log2(np.maximum(1, sizes / 64))).astype(np.int64)


def short_sketches_apart() -> Column:
    """Bits in which the short sketches of two sets differ."""
    return sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("lead_sketch")[i])) for i in range(SKETCH_WORDS)),
               F.lit(0))


def long_sketches_apart() -> Column:
    """Bits in which the long sketches of two sets differ, the longer one folded to the shorter."""
    words = F.least(F.size("sketch"), F.size("lead_sketch"))

    def folded(name: str) -> Column:
        fold = lambda first: F.aggregate(F.sequence(first, F.size(name) - 1, words), F.lit(0).cast("long"),
                                         lambda bits, i: bits.bitwiseXOR(F.col(name)[i]))
        return F.when(F.size(name) == words, F.col(name)).otherwise(F.transform(F.sequence(F.lit(0), words - 1), fold))

    apart = F.zip_with(folded("sketch"), folded("lead_sketch"), lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(apart, F.lit(0), lambda total, bits: total + bits)


def may_be_linked(apart: Column, percent: int) -> Column:
    """Whether two sets of known size that differ in ``apart`` elements or more can be linked."""
    return apart * (100 + percent) <= (F.col("size") + F.col("lead_size")) * (100 - percent)


def _profiles(size: int) -> Callable:
    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), size)
            names = np.array([[_mixed(s, np.uint64(n)).sum(dtype=np.uint64) for n in (3, 5)] for s in sets],
                             np.uint64).view(np.int64)
            yield pa.record_batch({
                "id": batch.column("id"), "node": batch.column("node"),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_a": names[:, 0].copy(), "set_b": names[:, 1].copy()})
    return profile


def _chosen(batches: Iterable[pa.RecordBatch], wanted: KeyFilter, size: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Nodes and sets of the wanted documents, batch by batch."""
    for batch in bounded(batches, "text", SLICE_BYTES):
        part = batch.filter(pa.array(wanted.hit(batch.column("key").to_numpy())))
        if part.num_rows:
            yield part.column("node").to_numpy(), shingle_sets(part.column("text"), size)


def element_levels(slim: DataFrame, wanted: KeyFilter, size: int) -> np.ndarray:
    """How many wanted sets have an element in each cell of the hash range, as a level of 0 to 255.

    Levels rise with the logarithm, so a byte per cell reaches the driver whatever the corpus.
    """
    parts, n = 16, 1 << CELL_BITS
    pack = lambda counts: pa.compress(counts.tobytes(), "zstd", asbytes=True)
    unpack = lambda packed: np.frombuffer(pa.decompress(packed, 4 * n // parts, "zstd"), np.uint32)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = np.zeros(n, np.uint8)  # few counts need more than a byte
        carried = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for _, sets in _chosen(batches, wanted, size):
            cells, counts = np.unique((np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64), return_counts=True)
            counts += low[cells]
            low[cells] = counts & 255
            over = counts > 255
            carried.append((cells[over], (counts[over] & ~255).astype(np.uint32)))
        cells, more = map(np.concatenate, zip(*carried))
        for part, bytes_ in enumerate(np.split(low, parts)):
            counts, here = bytes_.astype(np.uint32), cells // len(bytes_) == part
            np.add.at(counts, cells[here] % len(bytes_), more[here])
            yield pa.record_batch({"part": [part], "counts": pa.array([pack(counts)], pa.binary())})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n // parts, np.int64)
        for batch in batches:
            for packed in batch.column("counts"):
                total += unpack(packed.as_py())
        levels = np.minimum(255, np.rint(LEVELS_PER_DOUBLING * np.log2(total + 1.0))).astype(np.uint8)
        yield pa.record_batch({"part": [key[0].as_py()], "levels": pa.array([levels.tobytes()], pa.binary())})

    found = slim.mapInArrow(count, "part long, counts binary").groupBy("part").applyInArrow(add, "part long, levels binary")
    levels = np.zeros(n, np.uint8)
    for row in found.collect():
        levels[row.part * (n // parts):(row.part + 1) * (n // parts)] = np.frombuffer(row.levels, np.uint8)
    return levels


def _signatures(signer: Signer, wanted: KeyFilter, size: int) -> Callable:
    """All signatures of the wanted sets."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _chosen(batches, wanted, size):
            yield pa.record_batch({"sig": np.concatenate([signer.signatures(s) for s in sets]).view(np.int64)})
    return sign


def _meeting_sets(signer: Signer, wanted: KeyFilter, shared: KeyFilter, size: int) -> Callable:
    """Size, sketches and possibly shared signatures of each wanted set that has any."""
    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, sets in _chosen(batches, wanted, size):
            found = [sig[shared.hit(sig)] for sig in map(signer.signatures, sets)]
            sizes = np.array(list(map(len, sets)))
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.record_batch({
                "node": nodes, "size": sizes,
                "sketch": sketches(sets, np.full(len(sets), SKETCH_WORDS)),
                "long_sketch": sketches(sets, long_sketch_words(sizes)),
                "sigs": pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)),
            }).filter(pa.array(np.diff(ends) > 0))
    return meet


def similar_pairs(pairs: DataFrame, slim: DataFrame, meeting: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough; only sets that sketches don't tell apart are moved."""
    sketched = meeting.select("node", "size", "long_sketch")
    close = stage(pairs.join(sketched.toDF("a", "size", "sketch"), "a")
                  .join(sketched.toDF("b", "lead_size", "lead_sketch"), "b")
                  .where(may_be_linked(long_sketches_apart(), percent)).select("a", "b"), "near-pairs")
    paired, = build_filters(close.select(F.explode(F.array("a", "b")).alias("node"))
                            .select(F.xxhash64("node").alias("key")), F.lit(True))

    def needed_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, found in _chosen(batches, paired, size):
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.record_batch({
                "node": nodes, "elements": pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64))})

    sets = slim.mapInArrow(needed_sets, "node long, elements array<long>")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (close.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(both * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b"))


def different_lists(spots: DataFrame) -> DataFrame:
    """``spots`` (sig, node, size) without lists of one member and lists that repeat another's members.

    Near copies share most of their signatures, so the same sets meet again and again.  Lists are
    told apart by their length and 128 bits of hashes.
    """
    seen = spots.groupBy("sig").agg(F.count(F.lit(1)).alias("n"), *(
        F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1))).where("n > 1")
    first = seen.groupBy("n", "members_0", "members_1").agg(F.min("sig").alias("sig"))
    return stage(spots.join(first.select("sig"), "sig"), "near-lists")


def leader_pairs(spots: DataFrame, near: Callable[[str, str], Column], turn: int) -> DataFrame:
    """Each list's members against one of them, if in another group than it."""
    leader = F.min(F.struct(F.xxhash64("node", F.lit(turn)), F.col("node").alias("lead"),
                            F.col("size").alias("lead_size"), F.col("group").alias("lead_group")))
    lists = spots.groupBy("sig").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                     leader.alias("leader")).where("low < high")
    return (spots.join(lists.select("sig", "leader.*"), "sig")
            .where((F.col("group") != F.col("lead_group")) & near("size", "lead_size"))
            .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b")).distinct())


def main_groups(spots: DataFrame) -> DataFrame:
    """The most frequent group of each list that holds several: sig, main.

    Of equally frequent ones it is the lowest, so that every evaluation chooses the same.
    """
    return spots.groupBy("sig").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                    F.mode("group", deterministic=True).alias("main")
                                    ).where("low < high").select("sig", "main")


def remaining_pairs(spots: DataFrame, near: Callable[[str, str], Column], meeting: DataFrame,
                    percent: int) -> DataFrame:
    """Members of a list that are in different groups, unless their sketches rule a link out.

    Members of a list's main group only stand on one side, so a large group isn't paired with
    itself.  Short lists are joined with themselves, which gives a few pairs for each member;
    members of longer ones are compared in place (:func:`tiled_pairs`).
    """
    members = spots.join(main_groups(spots), "sig").join(meeting.select("node", "sketch"), "node")
    sizes = members.groupBy("sig").agg(F.count(F.lit(1)).alias("members"), F.count_if(F.col("group") != F.col("main")).alias("others"))
    members = stage(members.join(sizes, "sig"), "near-members")
    short = members.where(F.col("members") <= SHORT_LIST)
    others = short.where("group <> main").select(
        "sig", F.col("node").alias("lead"), F.col("size").alias("lead_size"), F.col("group").alias("lead_group"),
        F.col("sketch").alias("lead_sketch"))
    return (short.join(others, "sig")
            .where((F.col("group") != F.col("lead_group")) & near("size", "lead_size")
                   & may_be_linked(short_sketches_apart(), percent)
                   & ((F.col("group") == F.col("main")) | (F.col("node") < F.col("lead"))))
            .select(F.least("node", "lead").alias("a"), F.greatest("node", "lead").alias("b"))
            .union(tiled_pairs(members.where(F.col("members") > SHORT_LIST), percent)).distinct())


def tiled_pairs(members: DataFrame, percent: int) -> DataFrame:
    """The pairs of :func:`remaining_pairs` in long lists: a, b.

    Both sides of a list are cut into parts of about ``TILE`` members, and each task compares two
    parts.  Sets that often meet do so in many lists, so every set first gathers the others that
    it may be linked to, and pairs become rows only after that.
    """
    parts = lambda count: F.ceil(F.col(count) / TILE).cast("int")
    spread = lambda count: F.sequence(F.lit(0), parts(count) - 1)
    part = lambda count: F.pmod(F.hash("node"), parts(count))
    columns = ["sig", "node", "size", "group", "main", "sketch"]
    all_members = members.select(*columns, F.lit(False).alias("other"), part("members").alias("row"),
                                 F.explode(spread("others")).alias("column"))
    others = members.where("group <> main").select(*columns, F.lit(True).alias("other"),
                                                   F.explode(spread("members")).alias("row"), part("others").alias("column"))
    gathered = (all_members.union(others).groupBy("sig", "row", "column")
                .applyInArrow(_compare_tile(percent), "a long, found array<long>")
                .groupBy("a").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
    pairs = gathered.select("a", F.explode("found").alias("b"))
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _compare_tile(percent: int) -> Callable:
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        other = rows["other"].to_numpy()
        node, size, group, main = (rows[c].to_numpy() for c in ("node", "size", "group", "main"))
        sketch = pa.concat_arrays(rows["sketch"].chunks).flatten().to_numpy().view(np.uint64).reshape(len(node), -1)
        left, found = np.flatnonzero(~other), []
        for i in np.flatnonzero(other):
            total, apart = size[left] + size[i], np.bitwise_count(sketch[left] ^ sketch[i]).sum(1, dtype=np.int64)
            close = ((group[left] != group[i]) & (apart * (100 + percent) <= total * (100 - percent))
                     & (np.minimum(size[left], size[i]) * 100 >= np.maximum(size[left], size[i]) * percent)
                     & ((group[left] == main[left]) | (node[left] < node[i])))
            found.append(node[left[close]])
        ends = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.int64), *found])
        return pa.table({"a": node[other], "found": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}).filter(
            pa.array(np.diff(ends) > 0))
    return compare


def links_between(slim: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Groups (id, component) of the class representatives that are linked to another."""
    spark = slim.sparkSession
    wanted, = build_filters(classes.select(F.xxhash64("class").alias("key")), F.lit(True))
    levels = element_levels(slim, wanted, size)
    signer = Signer(levels, choose_boundary(levels, percent), percent)
    shared, = build_filters(slim.mapInArrow(_signatures(signer, wanted, size), "sig long")
                            .groupBy("sig").count(), F.col("count") > 1, key="sig")
    meeting = stage(slim.mapInArrow(_meeting_sets(signer, wanted, shared, size), "node long, size long, "
                                    "sketch array<long>, long_sketch array<long>, sigs array<long>"), "near-signatures")
    del wanted, levels, signer, shared  # 16 MB each, which the driver needs for the filters of the rounds
    spots = different_lists(meeting.select(F.explode(F.array_distinct("sigs")).alias("sig"), "node", "size"))
    near = lambda a, b: F.least(a, b) * 100 >= F.greatest(a, b) * percent
    groups = spark.createDataFrame([], "id long, component long")
    links = spark.createDataFrame([], "a long, b long")
    for turn in range(LEADER_ROUNDS + 1):
        now = (spots.join(groups, F.col("node") == F.col("id"), "left")
               .select("sig", "node", "size", F.coalesce("component", "node").alias("group")))
        pairs = leader_pairs(now, near, turn) if turn < LEADER_ROUNDS else remaining_pairs(now, near, meeting, percent)
        links = stage(links.union(similar_pairs(pairs, slim, meeting, size, percent)), "near-links")
        groups = components(links)
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: id, n_shingles, component_id.

    A document's set holds its distinct shingles of ``shingle_words`` words, A-Z in lower case;
    with fewer words, the whole sequence.  Documents are linked if their sets' intersection is
    at least ``min_percent`` of their union; ``component_id`` is the smallest id that links
    reach.  Null and blank texts have empty sets and no links.  Ids are whole numbers; null ids
    count as one document, below all others, as do rows that repeat an id.  Other columns are
    ignored.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("node"),
                       F.col(text_col).alias("text")).withColumn("key", F.xxhash64("node"))
    kind = slim.schema["id"].dataType.simpleString()
    profiles = stage(slim.mapInArrow(_profiles(shingle_words), f"id {kind}, node long, n_shingles long, "
                                     "set_a long, set_b long"), "near-profiles")
    classes = stage(profiles.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("node").alias("class")),
                    "near-classes")
    groups = links_between(slim, classes, shingle_words, min_percent)
    found = F.coalesce("component", "class", "node")
    return (profiles.join(classes, ["set_a", "set_b"], "left")
            .join(groups.withColumnRenamed("id", "of"), F.col("class") == F.col("of"), "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.when(found != _NO_ID, found).cast(kind).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each linked group, the one with the smallest id, with all its columns."""
    first = near_duplicates(docs, id_col, text_col, shingle_words, min_percent).where(
        F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("first"))
    whole = docs.select(F.struct("*").alias("doc"))  # its columns may have any name
    return whole.join(first, F.col(f"doc.{id_col}").eqNullSafe(F.col("first")), "left_semi").select("doc.*")
