"""Ranked lexical search: the best documents for each query, exact, in integer scores.

A term scores by how often it occurs in a document, against the document's length, times a
weight that falls with the share of documents holding it. The documents are read once for the
queries' terms, then searched in batches, each with an inverted index. A query's short lists
are summed into accumulators, term by term. These then count as one more list, with a bound of
its own, beside the long lists: documents are visited in order, and those whose bounds can't
reach the best scores so far are skipped.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.llm.tables import documents, read_table, written

# Characters of the queries that are answered together.
BLOCK = 1 << 23
# A list is short if it holds at most this share of a batch's documents.
SHORT = 0.05
# Documents visited at once.
STRETCH = 1024

# ASCII letters and digits and all other characters' bytes make up terms; the rest parts them.
_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_BYTES = 1 << 20


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """A text's terms, A-Z in lower case, in runs of bounded length; null has none."""
    data, start = (text or "").encode().translate(_TERMS), 0
    while start < len(data):
        end = data.find(b" ", start + _BYTES)
        end = end if end >= 0 else len(data)
        yield data[start:end].split()
        start = end


@dataclass(frozen=True)
class Queries:
    """For each query, the numbers of its terms and how often it repeats each."""

    terms: dict[bytes, int]
    lists: list[tuple[np.ndarray, np.ndarray]]


def _parsed(texts: list[str | None]) -> Queries:
    terms: dict[bytes, int] = {}
    lists = []
    for text in texts:
        counts = Counter(term for run in terms_of(text) for term in run)
        numbers = [terms.setdefault(term, len(terms)) for term in counts]
        lists.append((np.array(numbers, dtype=np.int64), np.array([*counts.values()], dtype=np.int64)))
    return Queries(terms, lists)


def _occurrences(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """doc_id, n and the queries' terms with their counts, for documents with any term."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            size, ends, found, times = [], [0], [], []
            for text in batch.column(1):
                length, held = 0, Counter()
                for run in terms_of(text.as_py()):
                    length += len(run)
                    held.update(map(number, run))
                held.pop(None, None)
                size.append(length)
                found += held.keys()
                times += held.values()
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, kind)) for x, kind in ((found, pa.int32()), (times, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, times array<long>")
    return found.where("n > 0")


class Index:
    """An inverted index of a batch of documents: for each term, documents and shares of score."""

    def __init__(self, lengths: np.ndarray, terms: pa.ListArray, times: pa.ListArray, average: tuple[int, int], size: int):
        count, total = average
        doc = np.repeat(np.arange(len(lengths)), terms.value_lengths().to_numpy())
        term, tf = terms.flatten().to_numpy(), times.flatten().to_numpy()
        m = 75 + (25 * lengths * count) // total
        share = (1_000_000_000 * tf) // (1000 * tf + 12 * m[doc])
        order = np.argsort(term, kind="stable")
        self.docs, self.shares = doc[order], share[order]
        self.ends = np.append(0, np.cumsum(np.bincount(term, minlength=size)))
        self.size = len(lengths)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.ends[term], self.ends[term + 1])
        return self.docs[span], self.shares[span]


def search(index: Index, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents that may be among a query's k best, and their scores.

    `weights` are those of the query's `terms`, repeats included. `least` is a score that k
    documents outside the index reach, or 1; only documents with as much are returned.
    """
    sums, long = np.zeros(index.size, dtype=np.int64), []
    for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
        docs, shares = index.postings(term)
        if not (weight and len(docs)):
            continue
        if len(docs) <= SHORT * index.size:
            sums[docs] += weight * shares
        else:
            long.append((docs, weight * shares))
    held = np.flatnonzero(sums)
    lists = [*long, (held, sums[held])] if len(held) else long
    lists.sort(key=lambda found: found[1].max())  # lowest bounds first
    bounds = np.cumsum([0, *(scores.max() for _, scores in lists)])

    best_docs, best_scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for start in range(0, index.size, STRETCH):
        end = min(start + STRETCH, index.size)
        # The first lists together stay below `least`: no document is visited for them alone.
        first = int(np.searchsorted(bounds, least)) - 1
        total = np.zeros(end - start, dtype=np.int64)
        for docs, scores in lists[first:]:
            a, b = np.searchsorted(docs, (start, end))
            total[docs[a:b] - start] += scores[a:b]
        visited = np.flatnonzero(total)
        total = total[visited]
        for i in reversed(range(first)):
            stay = total + bounds[i + 1] >= least
            visited, total = visited[stay], total[stay]
            if not len(visited):
                break
            docs, scores = lists[i]
            at = np.minimum(np.searchsorted(docs, visited + start), len(docs) - 1)
            total = total + np.where(docs[at] == visited + start, scores[at], 0)
        stay = total >= least
        if stay.any():
            best_docs = np.append(best_docs, visited[stay] + start)
            best_scores = np.append(best_scores, total[stay])
            if len(best_scores) >= k:
                least = max(least, int(np.partition(best_scores, -k)[-k]))
                best = best_scores >= least
                best_docs, best_scores = best_docs[best], best_scores[best]
    return best_docs, best_scores


def _kept(docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best; of equal scores, those with smaller ids."""
    order = np.lexsort((docs, -scores))[:k]
    return docs[order], scores[order]


def _answered(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The k best documents of each task for every row of `asked` (item_id, text)."""
    spark = docs.sparkSession
    queries = _parsed(asked["text"].to_pylist())
    found = written(_occurrences(docs, queries.terms), "occurrences")
    count, total = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(queries.terms), dtype=np.int64)
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1)))
    shared = spark.sparkContext.broadcast((queries.lists, weights, asked["item_id"].combine_chunks()))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, weights, items = shared.value
        top = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))] * len(lists)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            index = Index(batch.column(1).to_numpy(), batch.column(2), batch.column(3), (count, total), len(weights))
            for query, (terms, times) in enumerate(lists):
                docs, scores = top[query]
                least = int(scores[-1]) if len(scores) == k else 1
                more, reached = search(index, terms, times * weights[terms], k, least)
                if len(more):
                    top[query] = _kept(np.append(docs, ids[more]), np.append(scores, reached), k)
        query = np.repeat(np.arange(len(top)), [len(docs) for docs, _ in top])
        columns = [np.concatenate([found[i] for found in top]) for i in range(2)] if top else [query, query]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), items.take(pa.array(query)), *map(pa.array, columns)],
            names=["query", "item_id", "doc_id", "score"],
        )

    kind = spark.createDataFrame(asked.slice(0, 0)).schema["item_id"].dataType.simpleString()
    named = found.where("doc_id is not null").select(F.col("doc_id").cast("long"), "n", "terms", "times")
    return named.mapInArrow(best, f"query long, item_id {kind}, doc_id long, score long")


def ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best documents for every query: item_id, rank (from 1), doc_id, score.

    `docs` has `doc_id` (a number) and `text`, `queries` has `item_id` and `text`. Only
    documents with a score above 0 count; equal scores go by ascending doc_id. Null texts and
    those without terms find nothing and aren't found. Queries that repeat count once, and two
    with one id but different texts are ranked each for itself. Documents that repeat are found
    repeatedly; one without an id counts in the statistics, but isn't found. The documents are
    read once for every block of queries.
    """
    asked = queries.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [_answered(docs, asked.where(block == number).toArrow(), k).withColumn("block", F.lit(number)) for number in range(blocks)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    place = F.row_number().over(Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The best 20 of all documents for each benchmark item."""
    return ranked(documents(spark, base), read_table(spark, base, "benchmark"), k)
