"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length one. Each of several tables projects them on random normal
directions and cuts every projection into steps; vectors that fall into the same steps share
a bucket, and their cosine is then computed exactly. For vectors of length one a small
Euclidean distance and a large cosine are the same thing.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.llm.blocks import blocks, linked
from shoptide.llm.components import connected_components
from shoptide.llm.tables import read_table, written

SIMILARITY = 0.93
RECALL = 0.97
STEP = 2.0


def collision(distance: float, step: float = STEP) -> float:
    """The chance that two vectors at a distance fall into the same step of a projection."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - math.sqrt(2 / math.pi) / r * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, similarity: float = SIMILARITY, recall: float = RECALL) -> tuple[int, int]:
    """Projections of a table, and tables.

    Enough projections that a vector meets about one unrelated vector in a bucket, and enough
    tables that a pair just at `similarity` meets in one of them with the chance `recall`.
    """
    unrelated, near = collision(math.sqrt(2)), collision(math.sqrt(2 - 2 * similarity))
    width = max(1, math.ceil(math.log(max(vectors, 2)) / -math.log(unrelated)))
    return width, math.ceil(math.log(1 - recall) / math.log(1 - near**width))


@functools.lru_cache(maxsize=4)
def _projections(length: int, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random directions for vectors of a length, each with an offset and an odd factor."""
    rng = np.random.default_rng([length, 5])
    return rng.normal(size=(length, count)), rng.random(count), rng.integers(1 << 62, size=count, dtype=np.int64) * 2 + 1


def bucket_keys(unit: np.ndarray, width: int, tables: int) -> np.ndarray:
    """The bucket of each unit vector in each table."""
    directions, offsets, odd = _projections(unit.shape[1], tables * width)
    steps = np.floor(unit @ directions / STEP + offsets).astype(np.int64)
    mixed = (steps * odd).reshape(len(unit), tables, width).sum(axis=2)
    return mixed ^ (mixed >> 29)


def usable(vector: str = "embedding"):
    """Whether a vector has numbers only, and one that isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicate_vectors(
    rows: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Each row's links and component: vec_id, n_links, component_id, kept.

    `rows` has `vec_id`, `embedding` and `label`. Two rows link when their labels are equal
    and their vectors' cosine reaches `similarity`. Equal vectors are handled as one with a
    weight, so a vector that repeats very often costs no more than one. Vectors that are null,
    zero or hold a null or non-finite component, and rows without a label, link with nothing.
    """
    rows = rows.select("vec_id", "embedding", "label")
    good = rows.where(usable() & F.col("label").isNotNull())
    node = F.xxhash64("label", "embedding")
    classes = good.groupBy("label", "embedding").agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("vec_id"))
    classes = written(classes.withColumn("node", node), "vectors")
    width, tables = table_plan(classes.count(), similarity, recall)

    def units(vectors: list) -> np.ndarray:
        matrix = np.array(vectors, dtype=np.float64)
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of huge numbers finite
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding").to_pylist()
            lengths = np.array([*map(len, vectors)])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                found = bucket_keys(units([vectors[i] for i in at]), width, tables)
                some = batch.select(["node", "label"]).take(pa.array(np.repeat(at, tables)))
                table = pa.array(np.tile(np.arange(tables, dtype=np.int32), len(at)))
                size = pa.array(np.full(found.size, length, dtype=np.int32))
                columns = [*some.columns, size, table, pa.array(found.ravel())]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "label", "size", "tab", "bucket"])

    label = classes.schema["label"].dataType.simpleString()
    members = classes.select("node", "label", "embedding").mapInArrow(
        keys, f"node long, label {label}, size int, tab int, bucket long"
    )
    # The table's number is the key's rest, so a block knows which table it belongs to.
    key = F.xxhash64("label", "size", "tab", "bucket")
    members = members.select((key - F.pmod(key, F.lit(tables)) + F.col("tab")).alias("key"), "node")

    def compare(key: int, nodes: np.ndarray, vectors: list) -> tuple[np.ndarray, np.ndarray]:
        unit = units(vectors)
        link = unit @ unit.T >= similarity
        np.fill_diagonal(link, False)
        counted = link.copy()
        table = key % tables
        if table and link.any():
            a, b = np.nonzero(link)
            found = bucket_keys(unit, width, tables)[:, :table]
            counted[a, b] = ~(found[a] == found[b]).any(axis=1)  # else an earlier table counts it
        return link, counted

    payload = classes.select("node", "weight", F.col("embedding").alias("data"))
    links = written(linked(blocks(written(members, "buckets"), payload), compare), "links")
    return _per_row(rows, classes, links, node)


def _per_row(rows: DataFrame, classes: DataFrame, links: DataFrame, node) -> DataFrame:
    roots = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = (
        classes.select("node", "weight", "vec_id")
        .join(roots, "node", "left")
        .join(counts, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    # Both sides are tables, so that the rows of a very large component are split among tasks.
    known = written(known, "components")
    smallest = written(known.groupBy("component").agg(F.min("vec_id").alias("component_id")), "component-names")
    found = known.join(smallest, "component").select(
        "node", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    keyed = rows.select("vec_id", F.when(usable() & F.col("label").isNotNull(), node).alias("node"))
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(found, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def dedupe_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near duplicates among all embeddings of a label, at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, base, "embeddings"))
