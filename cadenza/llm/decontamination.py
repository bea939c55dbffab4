"""Finding benchmark passages in documents by winnowed fingerprints.

Of every window of neighbouring word-run hashes only the smallest is kept, on
both sides.  A span that a document shares with a benchmark item, if it is as
long as one window, then has at least one fingerprint in common.  From there
the texts are laid side by side and compared word by word, which finds exactly
the words that lie in shared spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut, let, lower_ascii, sent_if_small, split_words

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def words_of(text: Column) -> Column:
    return split_words(lower_ascii(text), NO_WORD)


def run_hashes(words: Column, size: int) -> Column:
    """A hash of every run of ``size`` words; none if there are fewer."""
    runs = F.slice(words, F.lit(1), F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(runs, lambda first, i: F.xxhash64(F.lit(size), first, *(F.get(words, i + k) for k in range(1, size))))


def fingerprints(words: Column, span: int) -> Column:
    """Place and hash of the runs that are smallest in some window; any ``span`` shared words have one in common."""
    size = (span + 1) // 2
    width = span - size + 1

    def smallest(hashes: Column) -> Column:
        windows = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (width - 1), F.lit(0)))
        least = F.transform(windows, lambda h, i: F.least(h, *(F.get(hashes, i + k) for k in range(1, width))) if width > 1 else h)
        over = lambda m, i: F.greatest(*(F.get(m, i - k) for k in range(width))) if width > 1 else F.get(m, i)
        return let(least, lambda m: F.filter(F.transform(hashes, lambda h, i: F.when(h == over(m, i), F.struct(i.alias("place"), h.alias("hash")))), lambda x: x.isNotNull()))

    return let(run_hashes(words, size), smallest)


def shared_words(words: Column, item: Column, shift: Column, span: int) -> Column:
    """Places in ``words`` that lie in a run of ``span`` equal words (all, if the item is shorter) when ``item`` begins at ``shift``."""
    run = F.least(F.size(item), F.lit(span))
    equal = F.array_join(F.transform(item, lambda w, i: F.when((i + shift >= 0) & (F.get(words, i + shift) == w), "1").otherwise("0")), "")
    starts = lambda bits: F.filter(F.sequence(F.lit(0), F.size(item) - run), lambda s: F.substring(bits, s + 1, run) == F.repeat(F.lit("1"), run))
    return F.array_distinct(F.flatten(F.transform(let(equal, starts), lambda s: F.sequence(s + shift, s + shift + run - 1))))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", span: int = 10) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words in passages shared with the benchmark) and ``items``, the sorted ids of these items as text.

    A passage is ``span`` words in a row, or a whole item that has fewer.
    Null texts have no words; items without an id or words match nothing.
    Rows that repeat an id are taken for one document and keep their row each.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = cut(benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col("text")).alias("item_words")).where("item is not null and size(item_words) > 0"))
    # Whole short items are looked up as they are, one length after the other.
    short = sorted(r[0] for r in items.where(F.size("item_words") < span).select(F.size("item_words")).distinct().collect())
    whole = lambda words, n: F.transform(run_hashes(words, n), lambda h, i: F.struct(i.alias("place"), h.alias("hash")))
    marks = let(words_of(F.col("text")), lambda w: F.concat(fingerprints(w, span), *(whole(w, n) for n in short)))
    item_marks = F.when(F.size("item_words") >= span, fingerprints(F.col("item_words"), span))
    for n in short:
        item_marks = item_marks.when(F.size("item_words") == n, whole(F.col("item_words"), n))
    wanted = items.select("item", F.explode(item_marks).alias("m")).select("item", "m.hash", F.col("m.place").alias("item_place"))
    met = narrow.where("id is not null").select("id", F.explode(marks).alias("m")).select("id", "m.place", "m.hash").join(wanted, "hash")
    met = cut(met.select("id", "item", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    texts = narrow.join(sent_if_small(met.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"]).select("id", words_of(F.col("text")).alias("words"))
    side_by_side = texts.join(met, "id").join(items.dropDuplicates(), "item")
    hits = side_by_side.select("id", "item", F.explode(shared_words(F.col("words"), F.col("item_words"), F.col("shift"), span)).alias("place"))
    found = hits.groupBy("id").agg(F.countDistinct("place").alias("n_hit"), F.sort_array(F.collect_set("item")).alias("items"))
    counts = narrow.select("id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long").alias("n_words"))
    return counts.join(found, "id", "left").select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
