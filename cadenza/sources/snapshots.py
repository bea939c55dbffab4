"""Published serving state as versioned Parquet snapshots.

A table ``name`` under a root folder is a set of version folders
``<root>/<name>/v=<n>/``.  A version is written in full first and only then
marked complete with an empty ``_COMPLETE`` file, so readers, who take the
newest complete version, never see a half-written snapshot and keep seeing
the previous one until then.  A snapshot being read is never overwritten:
every publish writes a new version.  A table never published reads as an
empty DataFrame of the expected schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MARKER = "_COMPLETE"

# Schemas of the published tables, used when a table was never published.
SCHEMAS = {
    "catalog": "src_pos BIGINT, id STRING, name STRING, artist STRING, album STRING, genre STRING",
    "ranking": "rank BIGINT, track_id STRING",
    "prefs": "user_id STRING, tracks ARRAY<STRING>, seq BIGINT",
    "current_rec": "user_id STRING, recommendation STRING, seq BIGINT",
    "history": "user_id STRING, history ARRAY<STRING>",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_versions(spark: SparkSession, root: str, name: str) -> list[tuple[int, bool]]:
    """(version, complete) pairs of a table, oldest first."""
    fs, base = _fs(spark, f"{root.rstrip('/')}/{name}")
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        leaf = status.getPath().getName()
        if status.isDirectory() and leaf.startswith("v="):
            try:
                version = int(leaf[2:])
            except ValueError:
                continue
            complete = fs.exists(status.getPath().suffix(f"/{MARKER}"))
            out.append((version, complete))
    return sorted(out)


def latest_complete(spark: SparkSession, root: str, name: str) -> int | None:
    done = [v for v, complete in list_versions(spark, root, name) if complete]
    return done[-1] if done else None


def version_path(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v={version}"


def publish(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as a new version of ``name`` and mark it complete; returns the version."""
    spark = df.sparkSession
    versions = list_versions(spark, root, name)
    version = (versions[-1][0] + 1) if versions else 1
    path = version_path(root, name, version)
    df.write.mode("errorifexists").parquet(path)
    fs, marker = _fs(spark, f"{path}/{MARKER}")
    fs.create(marker, False).close()
    return version


def read_latest(spark: SparkSession, root: str, name: str, schema: str | T.StructType | None = None) -> DataFrame:
    """The newest complete version of ``name``, or an empty DataFrame when none exists."""
    version = latest_complete(spark, root, name)
    if version is None:
        ddl = schema or SCHEMAS.get(name)
        if ddl is None:
            raise KeyError(f"no snapshot of {name!r} and no schema to return an empty table")
        return spark.createDataFrame([], ddl)
    return spark.read.parquet(version_path(root, name, version))


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    return latest_complete(spark, root, name) is not None


def read_version(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    """One complete version of ``name``."""
    if (version, True) not in list_versions(spark, root, name):
        raise ValueError(f"version {version} of {name!r} is not complete")
    return spark.read.parquet(version_path(root, name, version))
