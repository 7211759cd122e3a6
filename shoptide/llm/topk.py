"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector is cut into slices, and a slice's share of a score is one entry of that slice's
list. First, every list names its best entries; their whole scores give a cutoff that k
candidates reach. A candidate can only reach the cutoff if one of its entries holds an equal
part of it, so in the second phase each list gives up just the entries above that part, and
in the third those candidates' other entries are added up exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.llm.tables import read_table, written

SLICES = 4
SCALE = 256
# Rows of a block; blocks of queries meet blocks of candidates.
QUERIES = 1024
CANDIDATES = 16384

FOUND = "query_id long, vec_id long, score long"


def quantized(vector: str = "embedding"):
    """floor(256 * x) of every component as a double; null where a component is no number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("double")))


def _grid(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides keyed by (qb, cb), so that every query meets every vector in one block.

    The keys must have the same types on both sides, or equal keys end up in different tasks.
    """
    wide = max(1, math.ceil(queries.count() / QUERIES))
    long = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / CANDIDATES))
    cell = F.pmod(F.xxhash64("vec_id", "v"), F.lit(long)).cast("int").alias("cb")
    row = F.pmod(F.xxhash64("query_id", "q"), F.lit(wide)).cast("int").alias("qb")
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name) for n, name in ((wide, "qb"), (long, "cb"))]
    return queries.select("*", row, every[1]), vectors.select("vec_id", "v", cell, every[0])


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _scores(queries: pa.Table, vectors: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of candidates of the queries' length: query rows, ids, own id, slices' entries."""
    for length in np.unique(pc.list_value_length(queries["q"]).to_numpy()):
        q = queries.filter(pc.equal(pc.list_value_length(queries["q"]), int(length)))
        c = vectors.filter(pc.equal(pc.list_value_length(vectors["v"]), int(length)))
        if not (c.num_rows and length):
            continue
        left, right, ids = _matrix(q, "q"), _matrix(c, "v"), c["vec_id"].to_numpy()
        own = q["query_id"].to_numpy()
        cuts = np.linspace(0, length, min(SLICES, length) + 1).astype(int)
        for start in range(0, len(ids), 2048):
            some = slice(start, start + 2048)
            parts = [left[:, a:b] @ right[some, a:b].T for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield q, ids[some], own[:, None] == ids[some], np.stack(parts)


def whole_scores(parts: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The scores of some pairs, added up from their entries in all lists."""
    return parts[:, row, at].sum(axis=0)


def list_leaders(parts: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with the k best entries of a query in any of the lists."""
    n = min(k, own.shape[1])
    best = [np.argpartition(-np.where(own, -np.inf, entries), n - 1, axis=1)[:, :n] for entries in parts]
    best = np.sort(np.concatenate(best, axis=1), axis=1)
    fresh = np.append(np.ones((len(best), 1), dtype=bool), best[:, 1:] != best[:, :-1], axis=1)
    row, at = np.nonzero(fresh & ~np.take_along_axis(own, best, axis=1))
    return row, best[row, at]


def sufficient(parts: np.ndarray, own: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs with an entry that holds an equal part of their query's cutoff, or more."""
    enough = parts[0] >= (least := cutoff[:, None] / len(parts))
    for entries in parts[1:]:
        enough |= entries >= least
    return np.nonzero(enough & ~own)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> pa.Table:
    """The k best entries of each query; of equal scores, those with smaller ids."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    new = np.append(True, query[1:] != query[:-1]) if len(query) else np.zeros(0, dtype=bool)
    rank = np.arange(len(query)) - np.maximum.accumulate(np.where(new, np.arange(len(query)), 0))
    top = rank < k
    columns = [pa.array(x[top].astype(np.int64)) for x in (query, ids, score)]
    return pa.Table.from_arrays(columns, names=["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors for every query: query_id, rank (from 1), vec_id, score.

    Both tables have `vec_id` and `v`, an array of whole numbers as doubles; scores are exact
    up to 2^53. A query doesn't find vectors with its own id. Equal scores go to the smaller
    vec_id; a query with fewer candidates returns them all. Rows that repeat count once, and
    vectors of different lengths don't meet.
    """

    def leaders(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        for q, ids, own, parts in _scores(queries, vectors):
            row, at = list_leaders(parts, own, k)
            found.append((q["query_id"].to_numpy()[row], ids[at], whole_scores(parts, row, at)))
        return _best(*_joined(found), k)

    def resolved(key: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        for q, ids, own, parts in _scores(queries, vectors):
            cutoff = q["cutoff"].fill_null(float("-inf")).to_numpy()
            row, at = sufficient(parts, own, cutoff)
            total = whole_scores(parts, row, at)
            enough = total >= cutoff[row]
            found.append((q["query_id"].to_numpy()[row[enough]], ids[at[enough]], total[enough]))
        return _best(*_joined(found), k)

    vectors = vectors.distinct()
    queries = queries.distinct().select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    left, right = _grid(vectors, queries)
    first = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInArrow(leaders, FOUND)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    cutoffs = written(first, "leaders").distinct().withColumn("rank", F.row_number().over(by_score))
    cutoffs = cutoffs.where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("cutoff"))
    left = left.join(cutoffs, "query_id", "left")
    last = left.groupBy("qb", "cb").cogroup(right.groupBy("qb", "cb")).applyInArrow(resolved, FOUND)
    ranked = last.distinct().withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _joined(found: list[tuple[np.ndarray, ...]]) -> list[np.ndarray]:
    none = (np.zeros(0, dtype=np.int64),) * 3
    return [np.concatenate(column) for column in zip(none, *found, strict=True)]


def search_embeddings(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The best matches among all embeddings for every embedding whose id 50 divides."""
    rows = read_table(spark, base, "embeddings").select("vec_id", quantized().alias("v"))
    rows = written(rows.where("vec_id is not null and v is not null"), "vectors")
    return top_k(rows, rows.where("vec_id % 50 = 0"), k)
