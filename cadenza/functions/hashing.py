"""Seeded, engine-independent pseudo-randomness.

Every random choice in the package (train/test side, fallback picks, samples,
starter ratings) is a pure function of a seed, a tag naming the decision and
the keys of the row it is made for.  The value is the first 15 hex digits of
``md5(seed|tag|key1|key2...)`` read as a BIGINT, so it

* does not depend on partitioning, retries or row order, and
* can be recomputed in any SQL engine with ``md5`` (used by the tests).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296


def seeded_hash(seed: int, tag: str, *keys: Column) -> Column:
    """Non-negative BIGINT below 2**60 derived from seed, tag and keys."""
    text = F.concat_ws("|", F.lit(str(seed)), F.lit(tag), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, tag: str, *keys: Column) -> Column:
    """Uniform double in [0, 1)."""
    return (seeded_hash(seed, tag, *keys) % F.lit(TWO_POW_32)).cast("double") / F.lit(float(TWO_POW_32))


def uniform_int(seed: int, tag: str, lo: int, hi: int, *keys: Column) -> Column:
    """Uniform integer in the closed range [lo, hi]."""
    return F.lit(lo) + seeded_hash(seed, tag, *keys) % F.lit(hi - lo + 1)


def hash_sql(seed: int, tag: str, *key_sql: str) -> str:
    """The same hash as SQL text for DuckDB (used by reference queries in tests)."""
    parts = ", ".join([f"'{seed}'", f"'{tag}'", *[f"CAST({k} AS VARCHAR)" for k in key_sql]])
    return f"CAST(('0x' || substr(md5(concat_ws('|', {parts})), 1, 15)) AS BIGINT)"
