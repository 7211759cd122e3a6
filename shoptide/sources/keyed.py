"""A keyed table kept by a streaming service: a full base plus small per-batch deltas.

Each micro-batch publishes only the rows it changed, as `delta=<v>` (v = batch id + 1), so
it writes what it touches rather than the whole table; it still reads the whole table. Every `compact_every`
versions the service also publishes a full `base=<v>`. Deltas are filed under the epoch
of the base they follow (`epoch=<e>/delta=<v>`), so finding the current table lists one
entry per epoch plus the deltas of the latest epoch, not every version ever written. The current table is the latest base
with the rows of later deltas replacing those of the same key; a delete is kept as a row
with `_deleted` set, so a stale change can never bring a key back. Folders are published
once and never rewritten, so readers of an earlier version are never disturbed and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources.batches import is_published, publish


class KeyedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, compact_every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.compact_every = compact_every

    def _epoch(self, version: int) -> int:
        return (version - 1) // self.compact_every if version > 0 else 0

    def _folder(self, kind: str, version: int) -> str:
        if kind == "base":
            return f"{self.root}/base={int(version):012d}"
        return f"{self.root}/epoch={self._epoch(version):09d}/delta={int(version):012d}"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _listed(self, folder: str, prefix: str) -> list[int]:
        """Committed `prefix=<n>` folders directly under `folder`, as sorted numbers."""
        jvm, fs = self._fs()
        hfolder = jvm.org.apache.hadoop.fs.Path(folder)
        if not fs.exists(hfolder):
            return []
        found = []
        for status in fs.listStatus(hfolder):
            name = status.getPath().getName()
            if name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name.split("=", 1)[1]))
        return sorted(found)

    def _epochs(self) -> list[int]:
        jvm, fs = self._fs()
        hroot = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(hroot):
            return []
        return sorted(
            int(st.getPath().getName().split("=", 1)[1])
            for st in fs.listStatus(hroot)
            if st.getPath().getName().startswith("epoch=")
        )

    def _committed(self, after_base: int | None = None) -> dict[str, list[int]]:
        """Committed bases, and the committed deltas of the epochs from the latest base on."""
        bases = self._listed(self.root, "base")
        latest = bases[-1] if bases else 0
        if after_base is not None:
            latest = after_base
        first_epoch = self._epoch(latest + 1)
        deltas = []
        for epoch in self._epochs():
            if epoch >= first_epoch:
                deltas += self._listed(f"{self.root}/epoch={epoch:09d}", "delta")
        return {"base": bases, "delta": sorted(deltas)}

    def _write(self, df: DataFrame, kind: str, version: int) -> bool:
        return publish(self.spark, self._folder(kind, version), df.write.parquet)

    def is_initialized(self) -> bool:
        return bool(self._listed(self.root, "base"))

    def initialize(self, rows: DataFrame) -> None:
        """Publish `rows` (with a boolean `_deleted`) as version 0, once."""
        if not self.is_initialized():
            self._write(rows, "base", 0)

    def has_version(self, version: int) -> bool:
        return is_published(self.spark, self._folder("delta", version))

    def rows(self, upto: int | None = None) -> DataFrame:
        """Every key's current row, deleted keys included (as `_deleted` rows)."""
        bases = [b for b in self._listed(self.root, "base") if upto is None or b <= upto]
        if not bases:
            raise RuntimeError(f"no keyed table published at {self.root}")
        base = bases[-1]
        committed = self._committed(after_base=base)
        deltas = [d for d in committed["delta"] if d > base and (upto is None or d <= upto)]
        current = self.spark.read.parquet(self._folder("base", base))
        if not deltas:
            return current
        # At most `compact_every` deltas follow a base, so this union stays small.
        parts = [self.spark.read.parquet(self._folder("delta", d)).withColumn("_v", F.lit(d)) for d in deltas]
        changed = parts[0]
        for part in parts[1:]:
            changed = changed.unionByName(part)
        latest = changed.groupBy(self.key).agg(F.max_by(F.struct(*current.columns), "_v").alias("_r")).select("_r.*")
        kept = current.join(latest.select(self.key), self.key, "left_anti")
        return kept.unionByName(latest)

    def live(self) -> DataFrame:
        """The current table without deleted keys or bookkeeping."""
        return self.rows().filter(~F.col("_deleted")).drop("_deleted")

    def apply(self, version: int, changed: DataFrame) -> bool:
        """Publish the changed rows of `version` (full rows, `_deleted` set for deletes),
        and a compacted base every `compact_every` versions. False when already applied."""
        wrote = self._write(changed, "delta", version)
        if version % self.compact_every == 0 and not is_published(self.spark, self._folder("base", version)):
            self._write(self.rows(upto=version), "base", version)
        return wrote
