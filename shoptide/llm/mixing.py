"""Mix sources to target weights, in whole documents.

A source's target is met by whole passes over it plus a part of one. The part is fitted as a
subset sum: documents are counted by exact length, most of the budget is shared out over all
lengths alike, and a bounded knapsack fills what remains. A seed then picks which documents
of each length are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.llm.tables import documents, written

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
# The knapsack's budget: what it holds in memory, whatever the size of the source.
KNAPSACK = 1 << 16
# Rows that one window ranks, on average.
_RANKED = 1000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    words = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.size(F.filter(words, lambda w: w != "")).cast("long")


def source_targets(sizes: list[int], weights: tuple[float, ...], total: float, most: float) -> list[float]:
    """Targets that add up to `total`, by weight, none above `most` times its source's size.

    Weights repeat over the sources in order. What a capped source leaves goes to the others
    by weight, until none is above its cap.
    """
    share = [Fraction(weights[i % len(weights)]) for i in range(len(sizes))]
    caps, left = [Fraction(most) * s for s in sizes], Fraction(total)
    targets, open_ = [Fraction(0)] * len(sizes), set(range(len(sizes)))
    while open_:
        unit = left / sum(share[i] for i in open_)
        above = {i for i in open_ if share[i] * unit > caps[i]}
        for i in above or open_:
            targets[i] = caps[i] if above else share[i] * unit
        left -= sum(targets[i] for i in above)
        open_ = open_ - above if above else set()
    return [float(t) for t in targets]


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK) -> np.ndarray:
    """How many documents of each length to take, so that lengths add up to nearly `budget`.

    Never above the budget, nor more of a length than there are.
    """
    total = int(lengths @ counts)
    if budget >= total:
        return counts.copy()
    take = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int(lengths @ take)
    # Long documents first, down to what the knapsack can hold.
    for i in np.argsort(-lengths, kind="stable"):
        if left <= knapsack:
            break
        if 0 < lengths[i] <= left:
            more = min(int(counts[i] - take[i]), (left - knapsack) // int(lengths[i]) + 1, left // int(lengths[i]))
            take[i] += more
            left -= more * int(lengths[i])
    return take + _knapsack(lengths, counts - take, min(left, knapsack))


def _knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """The bounded knapsack: counts whose lengths add up to the largest sum within `budget`."""
    by = np.full(budget + 1, -1, dtype=np.int64)  # the length that first reached a sum
    by[0] = len(lengths)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if by[budget] >= 0:
            break
        if not 0 < length <= budget:
            continue
        edge = np.flatnonzero(by >= 0)
        for _ in range(int(counts[i])):
            edge = edge[edge + length <= budget] + length
            edge = edge[by[edge] < 0]
            if not len(edge):
                break
            by[edge] = i
    take, at = np.zeros(len(lengths), dtype=np.int64), int(np.flatnonzero(by >= 0)[-1])
    while at:
        take[by[at]] += 1
        at -= int(lengths[by[at]])
    return take


def mix_copies(
    docs: DataFrame,
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_PASSES,
) -> DataFrame:
    """How often the mix takes each document: `docs` with `source_size`, `target`, `copies`.

    `docs` holds `doc_id`, `size` and the source, and none of the names added. Sources count
    in code point order, a null one last. One row per source reaches the driver. Which
    documents are taken depends on their ids and sizes only, so reruns agree; rows that are
    equal in all three columns are told apart by nothing and may swap places.
    """
    spark = docs.sparkSession
    docs = written(docs.select("doc_id", source, "size"), "mix-sizes")
    lengths = docs.groupBy(source, "size").count()
    sources = lengths.groupBy(source).agg(F.sum(F.col("size") * F.col("count")).alias("n")).collect()
    sources.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [int(r["n"]) for r in sources]
    targets = source_targets(sizes, weights, share * sum(sizes), most)
    plan = [
        (r[0], size, target, int(target // size) if size else 0, round(target % size) if size else 0)
        for r, size, target in zip(sources, sizes, targets, strict=True)
    ]
    goals = spark.createDataFrame(plan, "mix_source string, source_size long, target double, passes int, rest long")

    def fitted(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values("size")
        take = fit_lengths(groups["size"].to_numpy(), groups["count"].to_numpy(), int(groups["rest"].iloc[0]))
        return groups.assign(take=take)[["mix_source", "size", "count", "take", "source_size", "target", "passes"]]

    same = F.col(source).eqNullSafe(F.col("mix_source"))
    by_length = (
        lengths.join(goals, same)
        .select("mix_source", "size", "count", "rest", "source_size", "target", "passes")
        .groupBy("mix_source")
        .applyInPandas(
            fitted,
            "mix_source string, size long, count long, take long, source_size long, target double, passes int",
        )
    )
    by_length = written(by_length.withColumnRenamed("size", "mix_size"), "mix-lengths")

    # The seeded order of the documents of one length, in buckets of bounded size.
    seed = F.xxhash64(F.lit("mix"), "doc_id")
    bucket = F.pmod(seed, F.ceil(F.col("count") / _RANKED)).alias("bucket")
    chosen = docs.join(by_length, same & (F.col("size") == F.col("mix_size")))
    chosen = chosen.select("doc_id", source, "size", "take", "source_size", "target", "passes", bucket)
    key = [source, "size"]
    before = Window.partitionBy(*key).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = chosen.groupBy(*key, "bucket").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    filled = filled.select(*[F.col(c).alias(f"b_{c}") for c in (*key, "bucket", "before")])
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy(*key, "bucket").orderBy(seed, "doc_id")))
    at = [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in (*key, "bucket")]
    copies = F.col("passes") + (F.col("rank") + F.col("b_before") <= F.col("take")).cast("int")
    return ranked.join(filled, at).select("doc_id", source, "size", "source_size", "target", copies.alias("copies"))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """The mix of all documents at one and a half times their size: words taken of each."""
    docs = documents(spark, base).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed(docs: DataFrame) -> DataFrame:
    """`docs` (`doc_id`, `text`, `source` and any others) with each row as often as the mix takes it.

    Rows of one id and length share what the mix takes of them.
    """
    size = word_count(F.col("text"))
    plan = mix_copies(docs.select("doc_id", "source", size.alias("size")))
    plan = plan.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("copies")).where("copies > 0").alias("p")
    # Rows travel as one column, whatever the names of theirs.
    rows = docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row")).alias("d")
    taken = rows.join(plan, [F.col(f"d.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "source", "size")])
    return taken.select("d.row", F.explode(F.sequence(F.lit(1), F.col("p.copies")))).select("row.*")
