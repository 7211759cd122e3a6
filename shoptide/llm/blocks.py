"""Compare the rows that share a bucket, in blocks of bounded size.

A bucket with many rows is cut into parts, and each pair of parts becomes a block of its own.
No task holds a whole bucket, and tasks give back links to a block's smallest member and
counts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one part of a bucket.
PART = 256

# Rows of a block: node numbers, their parts, and the payload column as a list.
Compare = Callable[[int, np.ndarray, list], tuple[np.ndarray, np.ndarray]]

LINKS = "node long, root long, links long"


def blocks(members: DataFrame, payload: DataFrame) -> DataFrame:
    """Rows of `payload` (`node`, `weight`, `data`) for each block of `members` (`key`, `node`).

    Buckets with one row are left out. Rows of one block lie together in one partition.
    """
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    shared = (
        members.join(sizes, "key")
        .select("key", "node", parts.alias("parts"), F.pmod(F.xxhash64("node", "key"), parts).cast("int").alias("part"))
        .select("key", "node", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("key", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "node")
    )
    return (
        shared.join(payload, "node")
        .select("key", "i", "j", "part", "node", "weight", "data")
        .repartition("key", "i", "j")
        .sortWithinPartitions("key", "i", "j", "node")
    )


def linked(rows: DataFrame, compare: Compare) -> DataFrame:
    """The links within the blocks of `rows`: node, the smallest node it hangs on, link count.

    `compare(key, nodes, data)` returns two square tables of booleans: which rows are linked,
    and which links this block counts. A linked row of weight w counts as w links.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            key, i, j, part, node, weight, data = block
            node, first = np.unique(np.array(node), return_index=True)  # a node's repeated rows are one
            if len(node) < 2:
                continue
            part, weight, data = np.array(part)[first], np.array(weight)[first], [data[f] for f in first]
            link, counted = compare(key[0], node, data)
            if i[0] != j[0]:
                counted = counted & (part[:, None] != part)
            some = link.any(axis=1)
            if some.any():
                root, links = node[_roots(link)], counted @ weight
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[some]), pa.array(root[some]), pa.array(links[some].astype(np.int64))],
                    names=["node", "root", "links"],
                )

    return rows.mapInArrow(links, LINKS)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The columns of each run of rows with equal `key`, `i` and `j`."""
    held: list[list] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(c)).astype(np.int64) for c in range(3)])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        columns = [column.to_pylist() for column in batch.columns]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            group = [column[start:end] for column in columns]
            if held and [c[0] for c in held[:3]] == [c[0] for c in group[:3]]:
                held = [a + b for a, b in zip(held, group, strict=True)]
            else:
                if held:
                    yield held
                held = group
    if held:
        yield held


def _roots(link: np.ndarray) -> np.ndarray:
    """For each row, the first row it is connected with."""
    link = link | np.eye(len(link), dtype=bool)
    root = link.argmax(axis=1)
    while True:
        near = np.where(link, root, len(link)).min(axis=1)
        near = np.minimum(near, root[near])
        if (near == root).all():
            return root
        root = near
