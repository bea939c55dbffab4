"""Column expressions that several operators of this package share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import shared_dir

SPACE = r"[\x20\x09-\x0D]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often and wherever ``body`` refers to it."""
    return F.get(F.transform(F.array(value), body), 0)


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def split_words(text: Column, delimiter: str = SPACE) -> Column:
    """The non-empty parts between delimiters; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{delimiter}+"), "")


def fold(key: Column, folds: int) -> Column:
    """A stable part from 0 to ``folds`` - 1 for each key."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def cut(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, where it outlives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def sent_if_small(keys: DataFrame, rows: int = 500_000) -> DataFrame:
    """``keys``, a few numbers per row, to be sent to all executors if there are at most ``rows``; else joins shuffle as usual."""
    return F.broadcast(keys) if keys.limit(rows + 1).count() <= rows else keys


def running_totals(numbers: Column, block: int = 256) -> Column:
    """For each number of an array, the sum of those before it.  Blocks keep the work in proportion to the array's length."""
    zero, none = F.lit(0).cast("long"), F.array().cast("array<bigint>")

    def before(values: Column) -> Column:
        grow = lambda s, x: F.struct(F.array_append(s["out"], s["sum"]).alias("out"), (s["sum"] + x).alias("sum"))
        return F.aggregate(values, F.struct(none.alias("out"), zero.alias("sum")), grow, lambda s: s["out"])

    total = lambda values: F.aggregate(values, zero, lambda s, x: s + x)
    starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(block))).otherwise(F.array().cast("array<int>"))
    joined = lambda blocks: F.flatten(F.zip_with(blocks, before(F.transform(blocks, total)), lambda b, base: F.transform(before(b), lambda x: x + base)))
    return let(F.transform(starts, lambda s: F.slice(numbers, s, F.lit(block))), joined)
