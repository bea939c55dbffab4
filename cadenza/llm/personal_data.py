"""Removing personal data, and the words that would still give it away.

Addresses and numbers are found by their form.  Taking them out isn't enough if
other words of the document appear with hardly anyone else.  How much a word
tells of an entity is their pointwise mutual information over the corpus's
documents, as a part of all there is to know of the entity: near 1 if the word
never appears without it.  Counts are smoothed, so entities and words that
appear once or twice are rated like all others.
Words above a threshold are replaced by their beginning, if that is common
enough to tell little, and removed otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut, let, running_totals, sent_if_small

# Each pattern begins where a run of its first character class does, or where the last match ended.  Java never steps
# back into possessive parts (++), so time grows with the text's length also where nothing matches.
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?<=[0-9])"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"\p{L}{4,}"
STEM = 3
# Each word counts as if it had appeared in so many more documents, with the entity as often as chance has it.
PRIOR = 0.5


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, kind: str, pattern: Column | str) -> Column:
    """All matches from left to right with ``start`` and ``end`` in characters, ``kind`` and the ``value``."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    order = [*PATTERNS, "term"].index(kind)

    def place(found: Column, gaps: Column) -> Column:
        steps = F.transform(found, lambda m, i: F.char_length(m).cast("long") + F.char_length(F.get(gaps, i)))

        def spans(before: Column) -> Column:
            def span(m: Column, i: Column) -> Column:
                start = F.get(before, i) + F.char_length(F.get(gaps, i))
                return F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), (start + F.char_length(m)).alias("end"), m.alias("value"))

            return F.transform(found, span)

        return let(running_totals(steps), spans)

    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,value:string>>")
    return let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern, -1), lambda g: place(m, g))).otherwise(none))


def find_entities(text: Column) -> Column:
    """Valid matches of all kinds by start, then kind."""
    valid = lambda kind: F.filter(matches(text, kind, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.sort_array(F.concat(*map(valid, PATTERNS)))


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def _stem(term: Column) -> Column:
    return F.concat(F.left(term, F.lit(STEM)), F.lit("*"))


def telling_terms(found: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Per text (``h1``, ``h2``) its ``terms`` that tell too much of an entity in it, each with a ``general`` form (empty to remove it).

    ``found`` has the distinct texts with entities, their ``entities``,
    ``words`` and number of ``copies``.  Every entity is rated with every word
    of its documents.
    """
    text = ["h1", "h2"]
    with_stems = let(_terms(F.col("text")), lambda w: F.concat(w, F.array_distinct(F.transform(w, _stem))))
    counted = cut(docs.select(F.explode(with_stems).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    entities = found.select(*text, "copies", F.explode("entities").alias("entity"))
    sizes = cut(entities.groupBy("entity").agg(F.sum("copies").alias("n_entity")))
    n_docs, most = docs.count(), sizes.agg(F.max("n_entity")).first()[0] or 0

    def told(n_both: Column, n: str) -> Column:
        """log(p(entity | term) / p(entity)) / log(1 / p(entity))"""
        share = F.col("n_entity") / F.lit(max(n_docs, 1))
        return 1 + F.log((n_both + PRIOR * share) / (F.col(n) + PRIOR)) / F.log(F.greatest(1 / share, F.lit(2.0)))

    # No word of more documents reaches the threshold, even if the most frequent entity is in all of them.
    rare = counted.where(F.col("n_term") <= 2 * max(most, 1) ** threshold * max(n_docs, 1) ** (1 - threshold))
    words = found.select(*text, F.explode("words").alias("term")).join(rare, "term")
    at_most = told(F.least("n_entity", "n_term"), "n_term")
    pairs = cut(words.join(entities.join(sent_if_small(sizes), "entity"), text).where(at_most >= threshold))
    met = pairs.groupBy("entity", "term", "n_entity", "n_term").agg(F.sum("copies").alias("n_both")).where(told(F.col("n_both"), "n_term") >= threshold)
    stems = counted.select(F.col("term").alias("stem"), F.col("n_term").alias("n_stem"))
    rated = met.withColumn("stem", _stem(F.col("term"))).join(stems, "stem")
    # The entity may have other words of this stem, in all of its documents at most.
    general = F.when(told(F.least("n_entity", "n_stem"), "n_stem") < threshold, F.col("stem")).otherwise("")
    telling = pairs.select(*text, "entity", "term").join(rated.select("entity", "term", general.alias("general")), ["entity", "term"])
    per_term = telling.groupBy(*text, "term").agg(F.min("general").alias("general"))
    return per_term.groupBy(*text).agg(F.sort_array(F.collect_list(F.struct("term", "general"))).alias("terms"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its ``mask``; of overlapping spans the first counts."""
    begin = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).cast("long").alias("at"))

    def add(state: Column, s: Column) -> Column:
        more = F.struct(F.concat(state["parts"], F.array(F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int")), s["mask"])).alias("parts"), s["end"].alias("at"))
        return F.when(s["start"] >= state["at"], more).otherwise(state)

    end = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, (s["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, begin, add, end))


def remove_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """One row per document: id, ``spans`` and ``text`` without them.

    A span has ``start`` and ``end`` in characters, ``kind`` (email, ip, card,
    phone or term), the ``value`` and its ``mask``.  Terms are looked for in
    documents that hold the entity they tell of.  Null counts as an empty text
    without spans.  Every row counts as a document, whatever its id.
    """
    # What is found belongs to the text, so two hashes of it lead back to its rows.
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2"))
    entity = lambda m: F.xxhash64(m["kind"], F.lower(F.regexp_replace(m["value"], r"[\x20().-]", "")))
    rows = cut(narrow.select("h1", "h2", find_entities(F.col("text")).alias("found"), _terms(F.col("text")).alias("words")).where(F.size("found") > 0))
    copies = rows.groupBy("h1", "h2").agg(F.count("*").alias("copies"))
    found = cut(rows.dropDuplicates(["h1", "h2"]).join(copies, ["h1", "h2"]).withColumn("entities", F.array_distinct(F.transform("found", entity))))
    per_text = found.select("h1", "h2", "found").join(telling_terms(found, narrow, threshold), ["h1", "h2"], "left")
    joined = narrow.join(per_text, ["h1", "h2"], "left")
    words = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms.term", "|"), F.lit(r")(?!\p{L})"))
    general = lambda m: F.get(F.filter("terms", lambda t: t["term"] == F.lower(m["value"])), 0)["general"]
    apart = lambda m: ~F.exists("found", lambda f: (f["start"] < m["end"]) & (m["start"] < f["end"]))
    told = F.when(F.col("terms").isNotNull(), F.filter(matches(F.col("text"), "term", words), apart))
    masked = lambda spans, mask: F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["order"].alias("order"), m["kind"].alias("kind"), m["end"].alias("end"), m["value"].alias("value"), F.coalesce(mask(m), F.lit("")).alias("mask")))
    none = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,value:string,mask:string>>")
    plain = F.coalesce(masked(F.col("found"), lambda m: F.concat(F.lit("<"), F.upper(m["kind"]), F.lit(">"))), none)
    spans = F.sort_array(F.concat(plain, F.coalesce(masked(told, general), none)))
    out = joined.select("id", "text", spans.alias("spans"))
    return out.select(F.col("id").alias(id_col), "spans", redact(F.col("text"), F.col("spans")).alias("text"))
