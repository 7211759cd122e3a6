"""Near-duplicate texts: an n-gram Jaccard join with a MinHash LSH forest.

Texts are compared as sets of word 5-grams. A text's MinHash values are dealt to several
prefix tries, each held as a sorted table, so that texts with a common prefix follow each
other. The prefix is shortened from its full length until it finds the wanted share of similar
pairs whatever the texts, that is, even if all pairs are just at the threshold. All texts that
share such a prefix in any trie are candidates; those whose signatures agree are then compared
exactly, n-gram by n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.arrow import in_runs
from shoptide.llm.blocks import blocks, linked
from shoptide.llm.components import connected_components
from shoptide.llm.tables import documents, written

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
TRIES = 16
DEPTH = 8
# Signatures of a pair at the threshold agree in so much less than expected only once in
# some hundred thousand pairs: more than four standard deviations.
SLACK = 0.16

_KNOWN = 200_000
_STEP = 4096
_MIX = np.random.default_rng(3).integers(1 << 63, size=(2, TRIES * DEPTH), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = np.random.default_rng(4).integers(1 << 63, size=WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shortest_prefix(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The prefix that finds the share `recall` of pairs even if all are just at `similarity`."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - similarity**depth) ** TRIES < recall:
        depth -= 1
    return depth


def fitting_prefix(matched: dict[int, int], shortest: int, recall: float = RECALL) -> int:
    """The longest prefix that finds the share `recall` of the similar pairs.

    `matched` counts similar pairs by the longest prefix they share in any trie. One missed
    pair is added to them, so that few pairs can't justify a long prefix.
    """
    wanted = recall * (sum(matched.values()) + 1)
    depth, found = DEPTH, matched.get(DEPTH, 0)
    while depth > shortest and found < wanted:
        depth -= 1
        found += matched.get(depth, 0)
    return depth


class Shingles:
    """Hashes of a text's word n-grams; hashes of words met before are looked up."""

    def __init__(self):
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        """The sorted distinct n-grams of a text, as numbers.

        Words are what white space separates, in lower case. A text of fewer words than an
        n-gram has is one n-gram; a text without words has none.
        """
        words = (text or "").lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        if len(self.known) > _KNOWN:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh3_64_digest(word.encode())
        hashes = np.frombuffer(b"".join([self.known[w] for w in words]), dtype=np.uint64)
        width = min(WORDS, len(hashes))
        grams = np.full(len(hashes) - width + 1, len(hashes) < WORDS and width, dtype=np.uint64)
        for place in range(width):
            grams += (hashes[place : place + len(grams)] ^ (hashes[place : place + len(grams)] >> np.uint64(31))) * _PLACES[place]
        return np.unique(grams ^ (grams >> np.uint64(32)))


def signature(grams: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of n-grams."""
    low = np.full(TRIES * DEPTH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(grams), _STEP):
        hashes = grams[start : start + _STEP, None] * _MIX[0] + _MIX[1]
        low = np.minimum(low, hashes.min(axis=0))
    return (low >> np.uint64(32)).astype(np.uint32)


def features(docs: DataFrame) -> DataFrame:
    """doc_id, text_key and for texts with words: node (names the n-gram set), signature."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles()
        for batch in in_runs(batches):
            nodes, signatures = [], []
            for text in batch.column(2):
                grams = shingles(text.as_py())
                nodes.append(xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None)
                signatures.append(signature(grams).tobytes() if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
                names=["doc_id", "text_key", "node", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        marked, f"doc_id {kind}, text_key long, node long, signature binary"
    )


def weighted_texts(rows: DataFrame) -> DataFrame:
    """One row for each n-gram set: node, signature, how many rows have it (weight), the first."""
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    texts = rows.where("node is not null").groupBy("node", "signature")
    return written(texts.agg(F.count(F.lit(1)).alias("weight"), F.min(first).alias("first")), "texts")


def forest(texts: DataFrame) -> DataFrame:
    """The forest: trie, label (its values of a signature) and node, in sorted order."""
    label = [F.substring("signature", trie * 4 * DEPTH + 1, 4 * DEPTH) for trie in range(TRIES)]
    rows = texts.select(F.posexplode(F.array(*label)).alias("trie", "label"), "node")
    order = ["trie", "label", "node"]
    return written(rows.repartitionByRange(*order).sortWithinPartitions(*order), "tries")


def _neighbours(depth: int):
    """Finds rows of the sorted tries that share `depth` values with the row before them."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.concat_batches([last, batch]) if last else batch
            last = batch.slice(batch.num_rows - 1)
            trie, node = np.asarray(rows.column(0)), np.asarray(rows.column(2))
            label = np.frombuffer(b"".join(rows.column(1).to_pylist()), dtype=np.uint32).reshape(-1, DEPTH)
            same = (label[1:, :depth] == label[:-1, :depth]).all(axis=1) & (trie[1:] == trie[:-1])
            a, b = node[:-1][same], node[1:][same]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return pairs


def _shared_prefixes(threshold: float):
    """For each pair whose signatures agree in the share `threshold`, the longest prefix shared in any trie."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(side.to_pylist()), dtype=np.uint32).reshape(-1, TRIES, DEPTH) for side in batch.columns)
            same = one == two
            same = same[same.mean(axis=(1, 2)) >= threshold]
            depths = np.cumprod(same, axis=2).sum(axis=2).max(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(depths.astype(np.int32))], names=["depth"])

    return measure


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """node, weight and text (as `data`) of the rows of `wanted`, each from one row of `docs`."""
    same = [F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")), F.xxhash64("d.text") == F.col("w.text_key")]
    wanted = wanted.select("node", "weight", "first.*").alias("w")
    return docs.alias("d").join(wanted, same).select("w.node", "w.weight", F.col("d.text").alias("data"))


def measured_prefix(docs: DataFrame, texts: DataFrame, tries: DataFrame, similarity: float, recall: float) -> int:
    """The prefix length at which `tries` find the share `recall` of similar neighbours.

    It tells how alike the similar texts of a corpus are. Neighbours share longer prefixes than
    other similar pairs, so the join doesn't rely on it: see `shortest_prefix`.
    """
    shortest = shortest_prefix(similarity, recall)
    pairs = tries.mapInArrow(_neighbours(shortest), "a long, b long").distinct()
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("signature").alias("one")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("signature").alias("two")), "b")
    depths = both.select("one", "two").mapInArrow(_shared_prefixes(similarity - SLACK), "depth int")
    return fitting_prefix({r["depth"]: r["count"] for r in depths.groupBy("depth").count().collect()}, shortest, recall)


def _agree(threshold: float):
    """Compares signatures: which pairs agree in the share `threshold` of their values."""

    def compare(key: int, nodes: np.ndarray, data: list) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(data), dtype=np.uint32).reshape(len(data), -1)
        same = np.zeros((len(data), len(data)), dtype=np.uint8)
        for value in values.T:
            same += value[:, None] == value
        link = same >= threshold * values.shape[1]
        np.fill_diagonal(link, False)
        return link, link

    return compare


def _exact(threshold: float):
    """Compares texts: which pairs have the Jaccard similarity `threshold`."""
    shingles = Shingles()

    def compare(key: int, nodes: np.ndarray, data: list) -> tuple[np.ndarray, np.ndarray]:
        sets = [shingles(text) for text in data]
        sizes = np.array([*map(len, sets)])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[gram] > 1  # the others are in no intersection
        column = np.cumsum(count > 1) - 1
        owner, gram = owner[shared], column[gram[shared]]
        both = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(gram, kind="stable")
        owner, gram = owner[order], gram[order]
        for start in range(0, int(gram[-1]) + 1 if len(gram) else 0, _STEP):
            a, b = np.searchsorted(gram, [start, start + _STEP])
            held = np.zeros((len(sets), int(gram[b - 1]) - start + 1), dtype=np.float32)
            held[owner[a:b], gram[a:b] - start] = 1
            both += held @ held.T
        link = both >= threshold * (sizes[:, None] + sizes - both) - 1e-6
        np.fill_diagonal(link, False)
        return link, link

    return compare


def _edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("node").alias("a"), F.col("root").alias("b"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Every row's class and links: doc_id, text_key, class_id, n_links, kept.

    `docs` has `doc_id` (a number) and `text`. Texts with the same n-grams are copies and
    handled as one text with a weight. `n_links` counts the other rows whose text has the
    Jaccard similarity `similarity` or more, copies included; `class_id` is the smallest
    doc_id that can be reached over such links, and `kept` marks its row. A text that is null or has no words links
    with nothing and is its own class. `text_key` is the hash of the text.
    """
    rows = written(features(docs), "signatures")
    texts = weighted_texts(rows)
    depth = shortest_prefix(similarity, recall)
    members = forest(texts).select(F.xxhash64("trie", F.substring("label", 1, 4 * depth)).alias("key"), "node")
    alike = linked(
        blocks(members, texts.select("node", "weight", F.col("signature").alias("data"))), _agree(similarity - SLACK)
    )
    groups = connected_components(_edges(alike))

    # One text of each candidate goes to the exact comparison, once for its whole group.
    groups = groups.union(groups.select("component", "component").distinct())
    groups = written(groups.select("node", F.col("component").alias("key")).distinct(), "groups")
    found = _texts_of(docs, texts.join(groups.select("node"), "node"))
    links = written(linked(blocks(groups, found), _exact(similarity)), "links")

    roots = connected_components(_edges(links))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = texts.join(roots, "node", "left").join(counts, "node", "left")
    # Both sides are tables, so that the rows of a very large class are split among tasks.
    known = written(known.withColumn("component", F.coalesce("component", "node")).drop("signature"), "classes")
    smallest = written(known.groupBy("component").agg(F.min("first").alias("kept")), "class-names")
    known = known.join(smallest, "component").select(
        "node", "kept", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("kept.doc_id")) & (F.col("text_key") == F.col("kept.text_key"))
    return (
        rows.select("doc_id", "text_key", "node")
        .join(known, "node", "left")
        .select(
            "doc_id",
            "text_key",
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("kept.doc_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            (F.col("node").isNull() | is_first).alias("kept"),
        )
    )


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """`docs` with one row of every class of near-duplicate texts: that of the smallest doc_id.

    Texts that are null or without words all stay.
    """
    marks = near_duplicates(docs, similarity, recall)
    copies = marks.groupBy("doc_id", "text_key", "kept").count().where("kept").alias("m")
    same = [F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")), F.xxhash64("d.text") == F.col("m.text_key")]
    # Rows travel as one column, whatever the names of theirs.
    stay = docs.select("doc_id", "text", F.struct("*").alias("row")).alias("d").join(copies, same)
    stay = written(stay.select("d.row", "d.doc_id", "m.text_key", "m.count"), "kept")
    repeated = stay.where("count > 1").dropDuplicates(["doc_id", "text_key"])
    return stay.where("count = 1").union(repeated).select("row.*")


def join_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all documents: word 5-grams, Jaccard similarity of 0.8 or more."""
    return near_duplicates(documents(spark, base).select("doc_id", "text")).select(
        "doc_id", "class_id", "n_links", "kept"
    )
