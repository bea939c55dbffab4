"""Keyed state written as an upsert log of parts: the row of the highest part wins per key.

Streaming sinks write the rows that changed in micro-batch ``n`` to
``<path>/part=<n>`` (overwritten if the batch is replayed after a restart)
and mark the part complete.  Reading resolves each key to its newest row
with a partial aggregation, so a key updated in many batches costs one
partial row per task.

Compaction keeps reads bounded: every ``compact_every`` parts, the newest
row of every key is written as one part marked as a base, and readers start
from the newest base instead of the first part.  Older parts are left in
place, so a replayed batch never loses what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.snapshots import MARKER, _fs

BASE_MARKER = "_BASE"


class UpsertLog:
    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str, compact_every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.compact_every = compact_every

    @property
    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in self.schema.split(",")]

    def complete_parts(self) -> list[int]:
        fs, base = _fs(self.spark, self.path)
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("part="):
                try:
                    n = int(leaf[5:])
                except ValueError:
                    continue
                if fs.exists(status.getPath().suffix(f"/{MARKER}")):
                    out.append(n)
        return sorted(out)

    def _is_base(self, part: int) -> bool:
        fs, marker = _fs(self.spark, f"{self.path}/part={part}/{BASE_MARKER}")
        return fs.exists(marker)

    def write(self, rows: DataFrame, part: int) -> None:
        """Write the changed rows of micro-batch ``part``; every ``compact_every`` parts, fold in a base."""
        target = f"{self.path}/part={part}"
        base = self.compact_every and part > 0 and part % self.compact_every == 0
        if base:
            # The newest row per key over earlier parts, overridden by this batch's rows.
            older = self.read(below=part).join(rows.select(*self.keys), self.keys, "left_anti")
            rows = older.unionByName(rows.select(*self.columns))
        rows.select(*self.columns).write.mode("overwrite").parquet(target)
        fs, marker = _fs(self.spark, f"{target}/{MARKER}")
        if base:
            fs.create(_fs(self.spark, f"{target}/{BASE_MARKER}")[1], True).close()
        fs.create(marker, True).close()

    def read_part(self, part: int) -> DataFrame:
        """The rows one part holds (for a base part: every key)."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/part={part}")

    def read(self, below: int | None = None) -> DataFrame:
        parts = [n for n in self.complete_parts() if below is None or n < below]
        bases = [n for n in parts if n % max(self.compact_every or 1, 1) == 0 and n > 0 and self._is_base(n)]
        if bases:
            parts = [n for n in parts if n >= bases[-1]]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        if len(parts) == 1:  # a part has every key once
            return self.read_part(parts[0])
        df = self.spark.read.option("basePath", self.path).schema(self.schema + ", part INT").parquet(
            *[f"{self.path}/part={n}" for n in parts]
        )
        values = [c for c in self.columns if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col("part"))
        return df.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
