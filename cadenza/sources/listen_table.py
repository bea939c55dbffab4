"""A listen table keyed by seq that merges batches without ever adding a seq twice.

Layout: ``<path>/part=<n>/day=<date>/*.parquet``.  Each merge writes one part
holding only the rows whose seq is not in an earlier complete part, then marks
the part complete.  Readers and later merges see complete parts only, so a
failed merge leaves nothing visible.  Redelivered copies of a seq carry the
same event time and hence the same day, so the "already present?" check reads
only the day partitions the batch touches (partition pruning), not the whole
table.

Two ways to number parts:

* ``merge(rows)`` takes the next free number: merging the same batch again
  adds nothing, because all its seqs are already present.
* ``merge(rows, part=batch_id)`` (streaming) compares only with parts below
  ``batch_id`` and overwrites its own part, so a replayed micro-batch after a
  restart writes the same rows again instead of duplicating them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.snapshots import MARKER, _fs


class KeyedEventTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema  # DDL including the ``day DATE`` column

    def _parts(self) -> list[tuple[int, bool]]:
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
                out.append((n, fs.exists(status.getPath().suffix(f"/{MARKER}"))))
        return sorted(out)

    def complete_parts(self) -> list[int]:
        return [n for n, done in self._parts() if done]

    def read(self, below: int | None = None) -> DataFrame:
        parts = [n for n in self.complete_parts() if below is None or n < below]
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/part={n}" for n in parts]
        df = self.spark.read.option("basePath", self.path).schema(self.schema + ", part INT").parquet(*paths)
        return df.drop("part")

    def read_part(self, part: int) -> DataFrame:
        """The rows a single part added (what one merge contributed)."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/part={part}")

    def merge(self, rows: DataFrame, part: int | None = None, distinct: bool = False) -> int:
        """Add the rows whose seq is new; returns the part number written.

        ``distinct`` says that no seq occurs twice in ``rows``, which saves a shuffle.
        """
        existing_parts = self._parts()
        if part is None:
            part = (existing_parts[-1][0] + 1) if existing_parts else 0
        new_rows = rows if distinct else rows.dropDuplicates(["seq"])
        if any(done and n < part for n, done in existing_parts):
            # From all rows: so neither removing copies nor joins that only add columns run for the days alone.
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            earlier = self.read(below=part)
            if days:
                earlier = earlier.filter(F.col("day").isin(days))
            new_rows = new_rows.join(earlier.select("seq"), "seq", "left_anti")
        target = f"{self.path}/part={part}"
        columns = [c.strip().split(" ")[0] for c in self.schema.split(",")]
        new_rows.select(*columns).write.mode("overwrite").partitionBy("day").parquet(target)
        fs, marker = _fs(self.spark, f"{target}/{MARKER}")
        fs.create(marker, True).close()
        return part


LISTEN_SCHEMA = "seq BIGINT, ts TIMESTAMP, user_id STRING, track_id STRING, day DATE"
QUARANTINE_SCHEMA = "seq BIGINT, ts TIMESTAMP, body STRING, reason STRING, day DATE"
PREDICTION_SCHEMA = "seq BIGINT, ts TIMESTAMP, user_id STRING, track_id STRING, predicted_next STRING, basis STRING, day DATE"
