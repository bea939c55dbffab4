"""Removing lines that earlier documents already have, up to a few changed words.

Two lines within k edits of each other share a part unchanged if one of them is
cut into k + 1 segments.  So every line gives the keys of its own segments and
those of the few parts where a segment of an equally long or slightly shorter
line could lie.  Lines with a common key are then compared by a bit-parallel
edit distance that follows only the band of 2 k + 1 diagonals.

An edit inserts, deletes or replaces a word, so it takes one edit to change a
word, however long it is.  The same join also works on characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut, sent_if_small
from cadenza.llm.linking import link_groups

#: Lines' names have several columns, so fewer of them are sent to all executors than plain ids.
WIDE_ROWS = 100_000
#: Lines are alike if one word in so many differs, and at most so many in all.
WORDS_PER_EDIT, WORD_EDITS = 8, 2


def segment_keys(symbols: Column, edits: int) -> Column:
    """Hashes of length, segment number and content for all segments that this array of hashes has or could match.

    An array of n symbols has ``edits`` + 1 segments; the last n modulo that
    many are one symbol longer than the others.
    """
    parts, looked_for = edits + 1, []
    for shorter in range(edits + 1):
        for i in range(parts):
            # What lies before the segment holds at most i edits, what lies behind it at most edits - i.
            low, high = max(-i, shorter - (edits - i)), min(i, shorter + (edits - i))
            looked_for += [(shorter, i, moved) for moved in sorted({0, *range(low, high + 1)} if not shorter else range(low, high + 1))]
    fields = ("shorter", "i", "moved")

    def key(at: Column) -> Column:
        length = F.size(symbols) - at["shorter"]
        long_ones, width = length % parts, F.floor(length / parts).cast("int")
        extra = F.greatest(F.lit(0), at["i"] - (parts - long_ones))
        content = F.slice(symbols, at["i"] * width + extra + at["moved"] + 1, width + (at["i"] >= parts - long_ones).cast("int"))
        return F.xxhash64(F.lit(edits), length, at["i"], content)

    places = F.array(*(F.struct(*(F.lit(v).alias(n) for n, v in zip(fields, values))) for values in looked_for))
    return F.array_distinct(F.transform(places, key))


def keys_by_length(symbols: Column, allowed: Callable[[Column], Column], budgets: Iterable[int]) -> Column:
    """Segment keys for every number of edits that this array may be apart from an equally long or shorter one.

    The shorter array of a pair says how many edits are ``allowed``.  Fewer
    edits need fewer, longer segments, which fewer unlike lines share.
    """
    size, none = F.size(symbols), F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(*(F.when((allowed(size - e) <= e) & (allowed(size) >= e), segment_keys(symbols, e)).otherwise(none) for e in budgets)))


def within_edits(a: Column, b: Column, edits: int, allowed: Column | None = None) -> Column:
    """Whether two arrays are at most ``edits`` insertions, deletions or replacements apart, or ``allowed``, if that is less.

    For each number of errors a bit per diagonal of the band says whether a
    prefix of ``a`` can be turned into the part of ``b`` read so far.
    """
    band = (1 << (2 * edits + 1)) - 1
    begin = F.array(*(F.lit(((1 << (e + 1)) - 1) << edits).cast("long") for e in range(edits + 1)))

    def read(state: Column, j: Column) -> Column:
        equal = F.lit(0).cast("long")
        for q in range(2 * edits + 1):
            equal = equal.bitwiseOR(F.when(F.get(a, j + (q - edits)) == F.get(b, j), F.lit(1 << q).cast("long")).otherwise(F.lit(0).cast("long")))

        def step(equal: Column) -> Column:
            rows = [F.get(state, 0).bitwiseAND(equal)]
            for e in range(1, edits + 1):
                less = F.get(state, e - 1)
                row = F.get(state, e).bitwiseAND(equal).bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
                rows.append(row.bitwiseAND(F.lit(band).cast("long")))
            return F.array(*rows)

        return F.get(F.transform(F.array(equal), step), 0)

    places = F.when(F.size(b) > 0, F.sequence(F.lit(0), F.size(b) - 1)).otherwise(F.array().cast("array<int>"))
    last = F.get(F.aggregate(places, begin, read), F.lit(edits) if allowed is None else F.least(allowed, F.lit(edits)))
    gap = F.size(a) - F.size(b)
    return (F.abs(gap) <= edits) & (F.call_function("shiftright", last, gap + edits).bitwiseAND(F.lit(1).cast("long")) == 1)


def _hashed(parts: Column) -> Column:
    """Hashes of the texts that aren't empty; they take less room and are compared faster."""
    return F.transform(F.array_remove(parts, ""), lambda part: F.xxhash64(part))


def repeated_lines(docs: DataFrame, edits: int | None = None, least_chars: int = 20) -> DataFrame:
    """``id`` and ``lines``, the numbers of those lines that an earlier document, or an earlier line of the same one, has.

    Equal lines are one class, and so are lines that are alike, directly or
    through others: if one word in eight differs and at most two do, or with
    ``edits``, if they have ``least_chars`` characters or more and are within so
    many characters of each other.  A class stays in the document with the
    smallest id, at its first place.
    """
    if edits is None:
        symbols, most = lambda line: _hashed(F.split(F.translate(line, "\t\x0b\f\r", "    "), " ")), WORD_EDITS
        allowed, budgets = lambda size: F.least(F.floor(size / WORDS_PER_EDIT), F.lit(most)).cast("int"), range(1, most + 1)
        compared = F.size("symbols") >= WORDS_PER_EDIT
    else:
        symbols, most = lambda line: _hashed(F.split(line, "")), edits
        allowed, budgets = lambda size: F.lit(most), [most]
        compared = (F.char_length(F.trim("line")) >= least_chars) & (F.size("symbols") > 2 * most)
    # Two hashes stand for a line from here on; its text doesn't move.
    h1, h2 = F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), F.col("line")).alias("h2")
    split = docs.select("id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line")).where(F.col("line").rlike(r"[\p{L}\p{N}]"))
    with_symbols = split.withColumn("symbols", symbols(F.col("line")))
    lines = cut(with_symbols.select("id", "line_no", h1, h2, F.when(compared, keys_by_length(F.col("symbols"), allowed, budgets)).alias("keys")))
    distinct = cut(lines.groupBy("h1", "h2", "keys").agg(F.min("id").alias("id"), F.count("*").alias("n")))

    named = distinct.select(F.struct("id", "h1").alias("node"), F.explode("keys").alias("bucket"))
    shared = cut(named.groupBy("bucket").count().where("count > 1").select("bucket"))
    members = cut(named.join(sent_if_small(shared), "bucket", "left_semi"))
    # Only the lines to compare are read once more.
    nodes = members.select("node.*").distinct()
    wanted = cut(lines.join(nodes, ["id", "h1"], "left_semi").groupBy("id").agg(F.collect_set("line_no").alias("wanted")))
    chosen = F.filter(F.split("text", "\n", -1), lambda _, i: F.array_contains("wanted", i))
    texts = docs.join(sent_if_small(wanted, WIDE_ROWS), "id").select("id", F.explode(chosen).alias("line"))
    texts = cut(texts.select(F.struct("id", h1).alias("node"), symbols(F.col("line")).alias("symbols")).dropDuplicates(["node"]))

    def close(pairs: DataFrame) -> DataFrame:
        side = lambda name: texts.select(F.col("node").alias(name), F.col("symbols").alias(f"symbols_{name}"))
        near = within_edits(F.col("symbols_a"), F.col("symbols_b"), most, allowed(F.least(F.size("symbols_a"), F.size("symbols_b"))))
        return pairs.join(side("a"), "a").join(side("b"), "b").where(near).select("a", "b")

    groups = link_groups(members, close)
    known = distinct.select("h1", "h2", "n", F.struct("id", "h1").alias("node")).join(groups, "node", "left").where("n > 1 or group is not null")
    known = cut(known.select("h1", "h2", F.coalesce("group", "node").alias("class")))
    found = lines.select("id", "line_no", "h1", "h2").join(sent_if_small(known, WIDE_ROWS), ["h1", "h2"])
    by_class = found.groupBy("id", "class").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))
    later = by_class.select("id", F.when(F.col("id") == F.col("class.id"), F.slice("lines", F.lit(2), F.size("lines"))).otherwise(F.col("lines")).alias("lines"))
    return later.where(F.size("lines") > 0).groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("lines"))).alias("lines"))


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int | None = None, least_chars: int = 20) -> DataFrame:
    """``docs`` with repeated lines taken out of the text and ``removed_lines``, their numbers from 0.

    ``repeated_lines`` says which lines these are.  Lines without a letter or
    digit always stay.  Texts without repeated lines, null and empty ones among
    them, stay as they are; texts and lines may have any length.  Rows that
    repeat an id are taken for one document; rows without an id stay.  An empty
    table gives no rows.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    # Columns of documents may have any name, so they travel as one.
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("doc"))
    joined = rows.join(repeated_lines(narrow, edits, least_chars), "id", "left")
    text = F.col("doc")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains("lines", i)), "\n")
    columns = [F.when(F.col("lines").isNull(), text).otherwise(kept).alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns if c != "removed_lines"]
    return joined.select(*columns, F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))
