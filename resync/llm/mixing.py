"""Mixing sources to target weights by hash thresholds.

Each document has a fixed hash.  A source whose target is r times its size takes every
document floor(r) times, and once more those whose hash lies below the source's threshold.
Thresholds come from histograms of sizes by leading hash bits: the bucket in which the
budget runs out is refined by the next bits until single documents are left.  A larger
budget always takes what a smaller one takes, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from resync.llm.arrow_text import WORD_PATTERN
from resync.llm.staging import stage

DIGIT_BITS = 12
DIGITS = 5
MAX_REPEATS = 3


def hash_prefix(digits: int) -> Column:
    """The first ``digits`` digits of the 60-bit hash in column ``key``."""
    return F.shiftright("key", DIGIT_BITS * (DIGITS - digits))


def targets(sizes: dict[str | None, int], weights: Sequence[float],
            max_repeats: float = MAX_REPEATS) -> dict[str | None, float]:
    """Words each source should give, for a mix as large as all sources together.

    Sources in code point order (null last) take the weights in turn, repeating them.  No
    target exceeds ``max_repeats`` times its source; what is cut off goes to the others by
    weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    found: dict[str | None, float] = {}
    left = float(sum(sizes.values()))
    while open_ := [s for s in order if s not in found]:
        unit = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if unit * weight[s] > max_repeats * sizes[s]]
        found |= {s: float(max_repeats * sizes[s]) for s in over} or {s: unit * weight[s] for s in open_}
        left = sum(sizes.values()) - sum(found.values())
    return found


def thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source, the hash below which documents add up to about the source's budget.

    ``sized`` has source, key and size.  The result is off by at most half of one document.
    """
    spark = sized.sparkSession
    done: dict[str | None, int] = {}
    at = {source: (0, budget) for source, budget in budgets.items()}
    for digits in range(1, DIGITS + 1):
        if not at:
            break
        open_ = spark.createDataFrame([(s, p, float(b)) for s, (p, b) in at.items()],
                                      "at_source string, prefix long, budget double")
        inside = sized.join(open_, F.col("source").eqNullSafe(F.col("at_source"))
                            & (hash_prefix(digits - 1) == F.col("prefix")))
        buckets = inside.groupBy("source", "budget", hash_prefix(digits).alias("bucket")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        so_far = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (buckets.withColumn("before", so_far - F.col("size"))
                    .where((F.col("before") <= F.col("budget"))
                           & (F.col("before") + F.col("size") > F.col("budget"))))
        found = {r.source: r for r in boundary.collect()}
        step = 1 << (DIGIT_BITS * (DIGITS - digits))
        for source, (prefix, budget) in list(at.items()):
            row = found.get(source)
            if row is None:  # the budget is not used up: all that is inside fits
                done[source] = (prefix + 1) << (DIGIT_BITS * (DIGITS - digits + 1))
            elif row.n == 1 or digits == DIGITS:
                takes = row.budget - row.before > row["size"] / 2
                done[source] = (row.bucket + takes) * step
            else:
                at[source] = (row.bucket, row.budget - row.before)
                continue
            del at[source]
    return done


def _sized(id_: Column, text: Column, source: Column) -> list[Column]:
    """The columns source, size and key that the choice depends on."""
    return [source.cast("string").alias("source"),
            F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long").alias("size"),
            F.shiftrightunsigned(F.xxhash64(id_, F.lit("mix")), 4).alias("key")]


def source_shares(sized: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: of, source_size, target, whole, threshold.

    The mix takes each of its documents ``whole`` times, and once more below ``threshold``.
    """
    sizes = {r.source: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    goal = targets(sizes, weights, max_repeats)
    whole = {s: int(goal[s] // n) if n else 0 for s, n in sizes.items()}
    cut = thresholds(sized, {s: goal[s] - whole[s] * sizes[s] for s in sizes if sizes[s]})
    return sized.sparkSession.createDataFrame(
        [(s, sizes[s], goal[s], whole[s], cut.get(s, 0)) for s in sizes],
        "of string, source_size long, target double, whole long, threshold long")


def copies(key: Column, whole: Column, threshold: Column, max_repeats: int = MAX_REPEATS) -> Column:
    """How often the mix takes a document of a source with this share."""
    return whole + ((key < threshold) & (whole < max_repeats)).cast("long")


def mixing_plan(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source",
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies, taken.

    ``size`` counts words (null texts have none), ``copies`` how often the mix takes the
    document and ``taken`` the words this gives.  Null is a source of its own.  The choice
    depends on ids, sizes and weights only, so reruns agree; rows that repeat an id are
    taken together, and null ids count as one id.
    """
    sized = stage(docs.select(F.col(id_col).alias("id"), *_sized(*map(F.col, (id_col, text_col, source_col)))), "mix-sizes")
    shares = source_shares(sized, weights, max_repeats)
    return sized.join(shares, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "source", "size", "source_size", "target",
        copies(F.col("key"), F.col("whole"), F.col("threshold"), max_repeats).alias("copies")
    ).withColumn("taken", F.col("size") * F.col("copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float], id_col: str = "doc_id",
                  text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed documents with all their columns; one taken twice is there twice.

    Every row is taken as often as :func:`mixing_plan` says, whether its id is null, repeated
    or neither: rows carry their own count and are not looked up by id.
    """
    named = [F.col(c) for c in (id_col, text_col, source_col)]
    shares = source_shares(stage(docs.select(*_sized(*named)), "mix-sizes"), weights)
    whole = docs.select(F.struct("*").alias("doc"), *_sized(*named))  # its columns may have any name
    # The shares are one small row per source, so documents stay where they are.
    return (whole.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("copies", copies(F.col("key"), F.col("whole"), F.col("threshold"))).where("copies > 0")
            .select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*"))
