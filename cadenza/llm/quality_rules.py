"""Quality rules whose limits follow each language and source.

A fixed cut-off that suits English prose drops good German, and one that suits
forums passes junk among encyclopedia pages.  Here every language and source
gets its own limits from quantile sketches of its documents.  Sketches merge,
so a source with few documents borrows the merged sketch of its language.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut, let, split_words

SYMBOLS = r"[#*$%&|<>]"

#: Each measure with the least width of its band.  Where most documents have no symbol at all, quantiles say nothing of how many are fine.
MEASURES = {"symbols_per_word": 0.1, "duplicate_line_share": 0.4, "repeated_word_share": 0.3, "mean_word_length": 1.0}


def repeated_words(words: Column) -> Column:
    """Words that lie in a run of three words which occurs twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda r: F.filter(r, lambda x, k: x["h"].eqNullSafe(F.get(r, k - 1)["h"]) | x["h"].eqNullSafe(F.get(r, k + 1)["h"])))
        places = F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.size(F.array_distinct(places)))

    runs = let(words, lambda w: F.transform(F.slice(w, F.lit(3), F.greatest(F.size(w) - 2, F.lit(0))), lambda last, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), last)))
    return let(runs, covered)


def measure_text(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with counts of words, their characters, symbols, repeated lines, repeated words and lines."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [c for c in docs.columns if c != text_col]
    return docs.select(*kept, split_words(text).alias("_words"), let(lines, lambda x: F.array(F.size(x), F.size(F.array_distinct(x)))).alias("_lines"), F.regexp_count(text, F.lit(SYMBOLS)).alias("_symbols")).select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"),
        (F.get("_lines", 0) - F.get("_lines", 1)).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.get("_lines", 0).cast("long").alias("n_lines"),
    )


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: tuple[str, str] = ("lang", "source"), reach: float = 6.0, least_docs: int = 200) -> DataFrame:
    """One row per document: its id, counts, measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words repeated.  Of the others, one is kept if each measure lies at
    most ``reach`` times the middle half's width from the median of its
    language and source, or within the measure's least width.  Groups of fewer
    than ``least_docs`` documents take the quantiles of their whole language.

    Null or empty texts have no words and fail; a null language or source is
    a group like others; repeated rows each give a row.
    """
    lang, source = groups
    counts = measure_text(docs.select(F.col(id_col).alias("id"), F.col(lang).alias("lang"), F.col(source).alias("source"), F.col(text_col).alias("text")))
    words = F.greatest(F.col("n_words"), F.lit(1))
    measured = cut(
        counts.withColumns(
            {
                "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
                "symbols_per_word": F.col("n_symbols") / words,
                "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
                "repeated_word_share": F.col("n_repeat_words") / words,
                "mean_word_length": F.col("word_chars") / words,
            }
        )
    )
    limits = _limits(measured.where(~F.col("base_failed")), reach, least_docs)
    same = F.col("d.lang").eqNullSafe(F.col("g.lang")) & F.col("d.source").eqNullSafe(F.col("g.source"))
    fits = reduce(lambda a, b: a & b, (F.col(m).between(F.col(f"low_{m}"), F.col(f"high_{m}")) for m in MEASURES))
    judged = measured.alias("d").join(limits.alias("g"), same, "left")
    return judged.select(
        F.col("d.id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"), *MEASURES
    )


def _limits(measured: DataFrame, reach: float, least_docs: int) -> DataFrame:
    """Lower and upper limit of every measure for each language and source."""
    by_source = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    by_source = cut(by_source)
    by_lang = by_source.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES))
    own = F.col("n") >= least_docs
    chosen = by_source.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")))
    chosen = chosen.select("s.lang", "s.source", *(F.when(own, F.col(f"s.{m}")).otherwise(F.col(f"l.{m}")).alias(m) for m in MEASURES))
    quantile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    bands = {m: F.greatest(reach * (quantile(m, 0.75) - quantile(m, 0.25)), F.lit(least)) for m, least in MEASURES.items()}
    return chosen.select("lang", "source", *(f(quantile(m, 0.5), band).alias(f"{side}_{m}") for m, band in bands.items() for side, f in (("low", lambda a, b: a - b), ("high", lambda a, b: a + b))))
