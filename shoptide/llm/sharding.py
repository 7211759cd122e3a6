"""Shards by consistent hashing with bounded loads.

The hash space is a ring of cells. Every shard owns many short stretches of it, its virtual
nodes, and takes the keys that fall there until it is full; the others continue clockwise to
the next shard with room. Capacities add up to the number of rows, so every shard ends up
full: counts differ by one at most, and most keys stay where the plain ring puts them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoptide.llm.tables import documents

# Cells bound what the plan of the ring holds, whatever the number of rows. They also bound
# a window's rows: one in 65,536 of all.
CELLS = 1 << 16
VIRTUAL_NODES = 128


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> np.ndarray:
    """The shard that owns each cell: that of the next virtual node clockwise.

    A shard's virtual nodes depend on its number alone, so one more shard takes cells only
    into itself. Where two shards meet in a cell, the smaller number has it.
    """
    owner = np.full(cells, shards)
    for shard in range(shards):
        nodes = np.random.default_rng([shard, 11]).integers(0, cells, virtual_nodes)
        owner[nodes] = np.minimum(owner[nodes], shard)
    at = np.flatnonzero(owner < shards)
    return owner[at[np.searchsorted(at, np.arange(cells)) % len(at)]]


def place_cells(counts: np.ndarray, shards: int, owners: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, first row, end, shard, slot of the first row).

    In each round, every row still without a place asks the next different shard clockwise
    from its cell; a full shard turns it away for good. No row asks a shard twice.
    """
    cells, total = len(counts), int(counts.sum())
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    size = room.copy()
    left, placed = counts.astype(np.int64).copy(), np.zeros(cells, dtype=np.int64)
    order = _clockwise(owners, shards)
    pieces = []
    for turn in range(shards):
        for cell in np.flatnonzero(left):
            shard = order[cell, turn]
            taken = int(min(left[cell], room[shard]))
            if taken:
                first = int(placed[cell])
                pieces.append((int(cell), first, first + taken, int(shard), int(size[shard] - room[shard])))
                placed[cell] += taken
                left[cell] -= taken
                room[shard] -= taken
    return pieces


def _clockwise(owners: np.ndarray, shards: int) -> np.ndarray:
    """For each cell, the shards in the order in which they follow clockwise."""
    cells = len(owners)
    ahead = np.full((cells, shards), 2 * cells)
    for shard in range(shards):
        at = np.flatnonzero(owners == shard)
        if len(at):
            after = np.searchsorted(at, np.arange(cells))
            ahead[:, shard] = np.append(at, at[0] + cells)[after] - np.arange(cells)
    return ahead.argsort(axis=1, kind="stable")


def ring_cell(key: Column, cells: int = CELLS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(cells)).cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, cells: int = CELLS) -> DataFrame:
    """`rows` with the columns `shard` and `slot` (from 0, without gaps in a shard).

    Rows are placed by `key`; rows that are equal in every column are counted together, so
    one that repeats without end is no burden to a task before the result. `rows` must not
    have columns named `shard`, `slot` or `ring_*`, nor any that can't be grouped by.
    """
    spark = rows.sparkSession
    counts = np.zeros(cells, dtype=np.int64)
    for cell, count in rows.groupBy(ring_cell(F.col(key), cells).alias("cell")).count().collect():
        counts[cell] = count
    pieces = spark.createDataFrame(
        place_cells(counts, shards, ring_owners(shards, cells=cells)),
        "ring_cell int, ring_first long, ring_end long, shard int, ring_slot long",
    )
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("ring_copies"))
    by_cell = Window.partitionBy("ring_cell").orderBy(F.xxhash64(key), *rows.columns)
    ranked = distinct.withColumn("ring_cell", ring_cell(F.col(key), cells)).withColumn(
        "ring_to", F.sum("ring_copies").over(by_cell.rowsBetween(Window.unboundedPreceding, 0))
    )
    low = F.greatest(F.col("ring_to") - F.col("ring_copies"), F.col("ring_first"))
    high = F.least("ring_to", "ring_end")
    slot = F.col("ring_slot") - F.col("ring_first")
    return (
        ranked.join(pieces, "ring_cell")
        .where(low < high)
        .select(*rows.columns, "shard", F.explode(F.sequence(low + slot, high + slot - 1)).alias("slot"))
    )


def shard_documents(spark: SparkSession, base: str, shards: int = 16) -> DataFrame:
    """Every document's shard and its slot there, with sizes and checksums for a manifest.

    Row counts of shards differ by one at most. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, base).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
