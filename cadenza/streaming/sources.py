"""Stream sources over Parquet tables and the common run pattern of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadenza.sources.snapshots import _fs


def _stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder, or a one-file glob for a single file."""
    fs, p = _fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    """A Parquet table read as a stream, at most 1,000 files per micro-batch by default."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
