"""Filtering URLs by what pages of the same host turned out to be.

Most hosts have few labelled pages, so their own share of good ones is mostly
chance.  Each host's share is drawn towards that of its registered domain, the
domain's towards its suffix, and the suffix's towards all pages, through
beta-binomial priors whose strength is estimated from how much the shares at
that level really differ.  A host is blocked only if even the upper bound of
its posterior share is too low.  Explicit rules go before all that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.expressions import cut, lower_ascii

#: (verdict, host, path): a rule holds for its host and all subdomains, for paths that begin with its own.
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for texts without ``://``."""
    url = F.coalesce(url, F.lit(""))
    part = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, like ``net/``, and its verdict; null where none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [(((host == h) | host.endswith(f".{h}")) & path.startswith(p), h + p, verdict) for verdict, h, p in ordered]
    pick = lambda k: F.coalesce(*(F.when(f[0], F.lit(f[k])) for f in fits)) if fits else F.lit(None).cast("string")
    return pick(1), pick(2)


def page_is_good(html: Column, least_words: int = 20) -> Column:
    """Whether a page's visible text is prose: enough words, few of them with markup signs.  Null without a page."""
    text = F.regexp_replace(F.regexp_replace(html, r"(?s)<(script|style|nav)\b.*?</\1>", " "), r"<[^>]*>", " ")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return (words >= least_words) & (F.regexp_count(text, F.lit(r"[#*$%|]")) < 0.3 * words)


def _strength(groups: DataFrame) -> tuple[float, float]:
    """Share of good pages over all groups, and the prior's weight in pages by the method of moments.

    The weight is two pages at least, so that a single page never decides.
    """
    g = groups.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum("good").alias("k"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("good") * F.col("good") / F.col("n")).alias("kk")).first()
    if not g["n"]:
        return 0.5, 2.0
    mean = (g["k"] + 0.5) / (g["n"] + 1)
    spread = (g["kk"] - 2 * mean * g["k"] + mean * mean * g["n"]) / (mean * (1 - mean))
    room = g["n"] - g["nn"] / g["n"] - (g["g"] - 1)
    alike = min(max((spread - (g["g"] - 1)) / room, 0.001), 1 / 3) if room > 0 else 0.1
    return mean, (1 - alike) / alike


def host_reputation(outcomes: DataFrame, z: float = 2.0) -> DataFrame:
    """Per host of ``outcomes`` (``host``, ``good``): posterior share of good pages with its lower and upper bound.

    Rows without an outcome count for nothing, but their hosts get the prior.
    """
    label = lambda n: F.substring_index("host", ".", -n)
    hosts = cut(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum(F.col("good").cast("long")), F.lit(0)).alias("good")).select("host", label(2).alias("domain"), label(1).alias("suffix"), "n", "good"))
    total = lambda *by: hosts.groupBy(*by).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes, domains = total("suffix"), total("domain", "suffix")
    labelled = F.col("n") > 0
    mean, weight = _strength(suffixes.where(labelled))
    shrunk = lambda prior, m: (F.col("good") + m * prior) / (F.col("n") + m)
    suffixes = suffixes.select("suffix", shrunk(F.lit(mean), weight).alias("suffix_share"))
    _, weight = _strength(domains.where(labelled))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk(F.col("suffix_share"), weight).alias("domain_share"))
    _, weight = _strength(hosts.where(labelled))
    share = shrunk(F.col("domain_share"), weight)
    width = z * F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))
    return hosts.join(domains, "domain").select("host", "n", share.alias("share"), (share - width).alias("low"), (share + width).alias("high"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", good: Column | None = None, rules=RULES, least_share: float = 0.5) -> DataFrame:
    """One row per page: id, ``host``, ``path``, the ``rule`` that fits, ``verdict`` (allow or block) and the host's posterior ``share``.

    ``good`` says of each page whether it was good, null if that isn't known.
    A host is blocked if the upper bound of its share lies below ``least_share``.
    A URL without a host counts under the empty host; repeated rows each give a row.
    """
    host, path = split_url(F.col(url_col))
    found = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), (F.lit(None).cast("boolean") if good is None else good).alias("good"))
    found = cut(found)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = found.join(host_reputation(found).withColumnRenamed("n", "host_pages"), "host", "left")
    return judged.select(F.col("id").alias(id_col), "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(F.col("high") < least_share, "block").otherwise("allow")).alias("verdict"), "share")
