"""Token counts, packing, quality rules, URL filters and the two models against plain versions and held-out rows."""

import binascii
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import jobs
from cadenza.llm.host_reputation import host_reputation, judge_urls
from cadenza.llm.language_id import fit_languages, identify_languages
from cadenza.llm.packing import OpenSequences, pack_documents
from cadenza.llm.quality_classifier import fit_quality, score_quality
from cadenza.llm.quality_rules import judge_quality, measure_text
from cadenza.llm.sampling import even_sample
from cadenza.llm.token_counts import longest_prefix, prefix_token_counts, token_totals, tokens_of_prefix

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Texts made up for these tests.
ODD = [None, "", " ", "a", "  a  b\n\n\nc ", "I've we'll 'r 'v x'l", "a!<|endoftext|>b<|endo", "日本語　 です", "🙂🙂 ok🙂", "x\x1cy\x85z \x1c\x1c a", "-" * 90, "a b c " * 40, "½ ²³ Ⅷ五", "a b c\na b c\n \n#x"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "xx" if i % 3 else None, "s", i) for i, t in enumerate(ODD)] + [(3, "a", "xx", None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


def test_every_prefix_has_the_tokenizers_count(spark, odd_docs):
    t = Tokenizer.from_file(TOKENIZER)
    texts = dict(enumerate(ODD))
    rows = prefix_token_counts(odd_docs, TOKENIZER).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode())
        assert row.prefix_tokens == [len(t.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
    totals = {(r.doc_id, r.n_bytes, r.n_tokens) for r in token_totals(odd_docs, TOKENIZER).collect()}
    assert totals == {(r.doc_id, r.n_bytes, r.prefix_tokens[-1]) for r in rows}


def test_prefix_questions(spark):
    docs = spark.createDataFrame([(1, "the cat sat on the mat")], "doc_id long, text string")
    counts = prefix_token_counts(docs, TOKENIZER)
    n, cut = counts.select(tokens_of_prefix(F.col("prefix_tokens"), 7), longest_prefix(F.col("prefix_tokens"), 3)).first()
    assert (n, cut) == (2, len("the cat sat"))


def test_packing_keeps_every_token_in_place(spark, odd_docs):
    t = Tokenizer.from_file(TOKENIZER)
    size, whole, places = 64, defaultdict(list), defaultdict(list)
    for r in pack_documents(odd_docs.where("source is not null"), TOKENIZER, size).collect():
        assert len(r.ids) == 4 * r.length
        whole[r.doc_id].append((r.piece, r.start, bytes(r.ids)))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(ODD):
        pieces = sorted(whole[i])
        ids = [*t.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(p[2] for p in pieces) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // size)))
        assert [p[1] for p in pieces] == [0, *range(len(ids) - size * (len(pieces) - 1), len(ids), size)][: len(pieces)]
    for found in places.values():
        ends = [0]
        for offset, length in sorted(found):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= size


def test_packing_wastes_little(spark, sf01):
    rows = jobs.pack_sequences(spark, sf01).agg(F.countDistinct("sequence_id").alias("n"), F.sum("length").alias("tokens")).first()
    assert rows.n <= 1.02 * rows.tokens / 2048 + 1


def test_the_number_of_sequences_hardly_depends_on_partitions(spark):
    # Texts made up of one repeated word, from 1 to 400 tokens.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("repeat(' a', int(1 + pmod(hash(id), 400)))").alias("text"))
    counted = {n: pack_documents(docs.repartition(n), TOKENIZER).agg(F.countDistinct("sequence_id"), F.sum("length")).first() for n in (1, 64)}
    assert counted[1][1] == counted[64][1]
    assert counted[64][0] <= 1.005 * counted[1][0] + 1


def test_pieces_go_where_the_squares_become_smallest():
    draw, size, places = random.Random(2), 12, OpenSequences(12)
    left = {}  # gap of each open sequence
    squares = lambda gaps: sum(n * n for gap, n in Counter(gaps.values()).items() if gap)
    for _ in range(3000):
        length = draw.randint(1, size)
        options = {s: squares({**left, s: gap - length}) for s, gap in left.items() if gap >= length}
        new = squares({**left, "new": size - length})
        sequence, offset = places.place(length)
        taken = options.get(sequence, new)
        assert offset == size - left.get(sequence, size)
        assert taken == min([new, *options.values()])
        left[sequence] = size - offset - length
        left = {s: gap for s, gap in left.items() if gap}


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered), len(lines)


def test_text_counts(spark, odd_docs, odd):
    for docs in (odd_docs.drop("n_words"), spark.read.parquet(f"{odd}/documents.parquet")):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in measure_text(docs.select("doc_id", "text")).collect():
            assert tuple(r)[1:] == plain_counts(texts[r.doc_id]), texts[r.doc_id]


def test_limits_follow_the_group(spark):
    # Long words are usual in one language and odd in the other.
    rows = [(i, " ".join(("w%03dx%02d" % (i, k)) + "y" * (12 if i % 2 else 3) for k in range(60)), "ab"[i % 2], "s") for i in range(100)]
    rows += [(200, rows[1][1], "a", "s"), (201, rows[0][1], "a", "t"), (202, None, None, None)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), least_docs=20).collect()}
    assert all(kept[i] for i in range(100)) and kept[201] and not kept[200] and not kept[202]


def test_rules_keep_good_documents(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    found = jobs.apply_quality_rules(spark, sf01).join(labels, "doc_id").where("not base_failed").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    assert dict(found)[1] > 0.98 and dict(found)[0] < 0.3


def test_url_rules(spark):
    # Made-up addresses.
    urls = {1: "http://a.NET/x", 2: "https://example.net/en/1?q#f", 3: "https://w.Example.com/de/1", 4: "https://a.org/fr/", 5: "https://a.org/fr", 6: "http://a.net", 7: None, 8: "mailto:x", 9: "http://notexample.com/de/1", 10: "http://q.com?a/b://c/d"}
    rows = judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string")).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert found == {
        1: ("a.net", "/x", "net/", "block"), 2: ("example.net", "/en/1", "example.net/en/", "allow"), 3: ("w.example.com", "/de/1", "example.com/de/", "block"),
        4: ("a.org", "/fr/", "org/fr/", "allow"), 5: ("a.org", "/fr", None, "allow"), 6: ("a.net", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("notexample.com", "/de/1", None, "allow"), 10: ("q.com", "", None, "allow"),
    }


def test_reputation_shrinks_small_hosts(spark):
    rows = [("bad.spam.com", False)] * 60 + [("new.spam.com", False), ("unseen.spam.com", None)] + [(f"h{i}.fine{i % 9}.org", True) for i in range(90)] + [("one.fine1.org", False)]
    share = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert share["bad.spam.com"].high < 0.5
    assert share["bad.spam.com"].share < share["unseen.spam.com"].share < share["h1.fine1.org"].share
    assert share["one.fine1.org"].high > 0.5


def test_held_out_languages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    found = jobs.detect_languages(spark, sf01).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_texts(spark, odd_docs, sf01):
    model = fit_languages(spark.read.parquet(f"{sf01}/documents.parquet"), sample_rows=200)
    found = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert len(found) == len(ODD)
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {i for i, t in enumerate(ODD) if not any(c.isalpha() for c in t or "")}
    assert identify_languages(odd_docs.limit(0), model).count() == 0


def test_held_out_quality(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = jobs.classify_quality(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    good, bad = [r for r in rows if r.quality], [r for r in rows if not r.quality]
    assert sum(r.predicted for r in good) > 0.97 * len(good)
    assert sum(r.predicted for r in bad) < 0.3 * len(bad)


@pytest.mark.parametrize("job", [jobs.count_tokens, jobs.apply_quality_rules, jobs.classify_quality, jobs.detect_languages])
def test_one_row_per_document_with_nulls_around(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_checksum_is_of_little_endian_ids(spark, sf01):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = pack_documents(docs, TOKENIZER).select("ids", F.crc32("ids").alias("c")).first()
    assert row.c == binascii.crc32(bytes(row.ids))


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, None)], 0.0)])
def test_quality_without_both_labels(spark, labels, score):
    docs = spark.createDataFrame([(1, "some text"), (2, None), (3, "")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == pytest.approx([score] * 3)
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))).count() == 0


def test_languages_without_a_row_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert [tuple(r) for r in identify_languages(docs, fit_languages(docs)).collect()] == [(1, "und", 0.0, False), (2, "und", 0.0, False)]


def test_samples_are_even_and_repeatable(spark):
    rows = [(i, "rare" if i % 50 == 0 else "usual") for i in range(2000)]
    one = even_sample(spark.createDataFrame(rows, "id long, label string"), "label", 100).collect()
    other = even_sample(spark.createDataFrame(rows[::-1], "id long, label string").repartition(7), "label", 100).collect()
    assert one == other and len(one) == 100 and sum(r.label == "rare" for r in one) == 40
