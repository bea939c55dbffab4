"""Personal data, line dedup, near-duplicates, decontamination and the pipeline against brute-force versions."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import jobs
from cadenza.llm.decontamination import find_passages
from cadenza.llm.expressions import running_totals
from cadenza.llm.line_dedup import deduplicate_lines, segment_keys, within_edits
from cadenza.llm.linking import connected_components, link_groups
from cadenza.llm.near_duplicates import group_near_duplicates
from cadenza.llm.personal_data import remove_personal_data

LOWER = {c: c + 32 for c in range(65, 91)}


def frame(spark, texts, extra=0):
    """Documents with a column that clashes with names the operators use."""
    return spark.createDataFrame([(i, t, extra) for i, t in enumerate(texts)], "doc_id long, text string, lines int")


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


# --- personal data; all addresses and numbers are made up


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(x) <= 255 for x in found.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d // 5 + 2 * d % 10 for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_personal_data_forms(spark):
    texts = ["mail a.b@c-d.org, x@y, é@z.fr and q@w.de_r@t.com.", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.02.3.0255 9.9.9.1000", "4539 1488 0343 6467 or 4539148803436468", "🙂 +1 (415) 555-2671. +12 3", "", None]
    rng = random.Random(9)
    texts += ["".join(rng.choice(["1", "25", "4539148803436467", ".", " ", "-", "+", "(", "@", "a", "b.c", "é", "\n"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = remove_personal_data(frame(spark, texts)).collect()
    assert len(rows) == len(texts) and sum(len(r.spans) for r in rows) > 50
    for r in rows:
        text = texts[r.doc_id] or ""
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "term"] == plain_spans(text), text
        assert all(text[s.start : s.end] == s.value for s in r.spans)
        assert r.spans or r.text == text


def test_telling_words_go_with_the_entity(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    texts = [f"{word()} harbourmaster {word()} jo@x.org {word()} again {word()}" for _ in range(6)]
    texts += [f"{word()} again harbour {word()}" for _ in range(300)]
    rows = {r.doc_id: r for r in remove_personal_data(frame(spark, texts)).collect()}
    assert all([s.value for s in rows[i].spans if s.kind == "term"] == ["harbourmaster"] for i in range(6))
    assert all("har* " in rows[i].text and "<EMAIL>" in rows[i].text and "again" in rows[i].text for i in range(6))
    assert all(rows[i].text == texts[i] for i in range(6, 306))


def test_words_of_entities_named_once_or_twice(spark):
    texts = ["the zeppelinist may be asked about " + "again " * 40 + "by mail to jo@x.org", "call +1 415 555 2671, the harbourmaster", "harbourmaster again at +1 415 555 2671"]
    texts += [f"again about mail, call zeppelin harbour {i}" for i in range(300)]
    rows = {r.doc_id: r for r in remove_personal_data(frame(spark, texts)).collect()}
    told = [{s.value for s in rows[i].spans if s.kind == "term"} for i in range(3)]
    assert told == [{"zeppelinist", "asked"}, {"harbourmaster"}, {"harbourmaster"}]
    assert rows[0].text.startswith("the zep* may be  about again") and rows[2].text == "har* again at <PHONE>"
    assert all(rows[i].text == texts[i] for i in range(3, 303))


def test_running_totals(spark):
    row = spark.range(1).select(running_totals(F.sequence(F.lit(0), F.lit(999)).cast("array<bigint>")).alias("x"), running_totals(F.array().cast("array<bigint>")).alias("none")).first()
    assert row.x == [n * (n - 1) // 2 for n in range(1000)] and row.none == []


# --- edit distance and lines


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def changed(rng, text, edits):
    text = list(text)
    for _ in range(edits):
        at = rng.randrange(len(text) + 1)
        text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", "🙂"])
    return "".join(text)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_band_matches_edit_distance(spark, edits):
    rng = random.Random(edits)
    pairs = [("", ""), ("", "a"), ("abcd", ""), ("ab", "ba")]
    for _ in range(150):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
        pairs.append((a, changed(rng, a, rng.randrange(6))))
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", within_edits(F.array_remove(F.split("a", ""), ""), F.array_remove(F.split("b", ""), ""), edits).alias("near")).collect()
    for r in rows:
        assert r.near == (edit_distance(r.a, r.b) <= edits), (r.a, r.b)


@pytest.mark.parametrize("edits", [1, 2])
def test_arrays_within_edits_share_a_key(spark, edits):
    rng = random.Random(edits)
    pairs = []
    for _ in range(400):
        a = "".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(8, 30)))
        pairs.append((a, changed(rng, a, edits)))
    found = lambda text: segment_keys(F.transform(F.split(text, ""), lambda c: F.xxhash64(c)), edits)
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", F.arrays_overlap(found("a"), found("b")).alias("meet"))
    assert [(r.a, r.b) for r in rows.collect() if not r.meet] == []


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_against_all_pairs(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(18, 40))).strip().ljust(18, "z") for _ in range(25)]
    texts = ["\n".join([*(changed(rng, rng.choice(base), rng.randrange(4)) for _ in range(4)), "short", "", "short"]) for _ in range(40)] + [None, "", "\n\n"]
    lines = {(i, k): line for i, t in enumerate(texts) for k, line in enumerate((t or "").split("\n")) if re.search(r"\w", line)}
    near = lambda a, b: a == b or min(len(a.strip(" ")), len(b.strip(" "))) >= 12 and edit_distance(a, b) <= edits
    root = smallest_reachable(lines, [(a, b) for a, b in combinations(lines, 2) if near(lines[a], lines[b])])
    gone = defaultdict(list)
    for place, first in root.items():
        if place != first:
            gone[place[0]].append(place[1])
    rows = deduplicate_lines(frame(spark, texts), edits=edits, least_chars=12).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.removed_lines == sorted(gone[r.doc_id])
        text = texts[r.doc_id]
        assert r.text == (text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[r.doc_id]))
        assert r.lines == 0


def test_lines_with_changed_words_against_all_pairs(spark):
    rng = random.Random(4)
    base = [[rng.choice("abcdefgh") * rng.randrange(1, 9) for _ in range(rng.choice([5, 8, 11, 16, 30]))] for _ in range(30)]

    def altered(words):
        words = list(words)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.randrange(2)] = rng.choice([[], ["internationalization"], ["x"]])
        return rng.choice([" ", "  "]).join(words)

    texts = ["\n".join(altered(rng.choice(base)) for _ in range(4)) for _ in range(60)]
    lines = {(i, k): line for i, t in enumerate(texts) for k, line in enumerate(t.split("\n")) if re.search(r"\w", line)}
    allowed = lambda a, b: min(len(a.split()) // 8, len(b.split()) // 8, 2)
    near = lambda a, b: a == b or min(len(a.split()), len(b.split())) >= 8 and edit_distance(a.split(), b.split()) <= allowed(a, b)
    root = smallest_reachable(lines, [(a, b) for a, b in combinations(lines, 2) if near(lines[a], lines[b])])
    gone = defaultdict(list)
    for place, first in root.items():
        if place != first:
            gone[place[0]].append(place[1])
    assert {r.doc_id: r.removed_lines for r in deduplicate_lines(frame(spark, texts)).collect()} == {i: sorted(gone[i]) for i in range(len(texts))}


def test_lines_that_differ_in_one_word_each(spark):
    line = "We had {} with butter and a cup of tea at noon"
    docs = frame(spark, [line.format(w) for w in ("internationalization", "bread", "crust")])
    assert [r.removed_lines for r in deduplicate_lines(docs).orderBy("doc_id").collect()] == [[], [0], [0]]


def test_lines_of_tables_with_any_columns(spark):
    docs = spark.createDataFrame([(1, "a b\na b", 5, "x", "y"), (None, "a b", 6, None, None)], "doc_id long, text string, id int, _removed string, keys string")
    rows = deduplicate_lines(docs).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "a b", 5, "x", "y", [1]), (None, "a b", 6, None, None, [])]
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_lines_with_a_changed_word(spark):
    line = "Subscribe to our monthly letter and read the news of the harbour before anyone else does"
    texts = [line, line.replace("monthly", "weekly"), line.replace("harbour", "town"), line.replace("news of", "latest news of"), line.replace("Subscribe to our monthly letter", "Write us a long letter today")]
    assert [r.removed_lines for r in deduplicate_lines(frame(spark, texts)).orderBy("doc_id").collect()] == [[], [0], [0], [0], []]


def test_short_copies_go_and_marks_stay(spark):
    rows = deduplicate_lines(frame(spark, ["Read more\n---\n今天天气很好。", "Read more\n---\n今天天气很好。\nRead mort"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["Read more\n---\n今天天气很好。", "---\nRead mort"]


def test_repeated_rows_keep_their_lines(spark):
    docs = frame(spark, ["a line that is long enough\nshort", "a line that is long enough"])
    rows = deduplicate_lines(docs.unionAll(docs.where("doc_id = 0"))).orderBy("doc_id").collect()
    assert [r.removed_lines for r in rows] == [[], [], [0]]


# --- groups


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(80), 100 + rng.randrange(80)) for _ in range(60)]
    links = [(a, b) for a, b in links if a != b]
    found = {r.node: r.group for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({n for x in links for n in x}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("turns", [1, 3])
def test_groups_miss_no_link(spark, turns):
    # In one bucket, numbers are linked if they are two apart: even and odd ones are chains that no pivot holds together.
    members = spark.createDataFrame([("x", n) for n in range(24)] + [("y", 30), ("y", 33)], "bucket string, node long")
    found = link_groups(members, lambda pairs: pairs.where("b - a = 2"), turns=turns)
    assert {r.node: r.group for r in found.collect()} == {n: n % 2 for n in range(24)}


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: rng.choice("The a of in on at It by to be".split()) + str(rng.randrange(30))
    base = [[word() for _ in range(rng.choice([1, 3, 5, 40, 90, 200]))] for _ in range(12)]
    texts = [None, "", " \n", "A b", "a B", "a b"]
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = word()
        texts.append(rng.choice(" \n\t").join(words))
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = smallest_reachable(range(len(texts)), links)
    rows = group_near_duplicates(frame(spark, texts)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert group_near_duplicates(frame(spark, texts).limit(0)).count() == 0


# --- benchmark passages


@pytest.mark.parametrize("span", [3, 10])
def test_passages_against_all_windows(spark, span):
    rng = random.Random(span)
    word = lambda: rng.choice(["the", "Of", "é", "x1", "and", "in"]) + rng.choice("ab")
    items = [" ".join(word() for _ in range(n)) for n in (1, 2, 4, 9, 10, 11, 30, 30)] + ["", None, "the the the the the the the the the the the"]
    texts = [" ".join(word() for _ in range(60)) for _ in range(25)] + [None, "", "...", "the " * 40]
    texts += [f"{word()}, {rng.choice(items[4:8])}; {word()}" for _ in range(15)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_passages(frame(spark, texts), benchmark, span=span).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w, hit, found = words(texts[r.doc_id]), set(), set()
        for k, item in enumerate(map(words, items)):
            n = min(span, len(item))
            windows = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else ()
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(k))
        assert (r.n_words, r.n_hit, r.items) == (len(w), len(hit), sorted(found))


# --- jobs and pipeline


@pytest.mark.parametrize("job", [jobs.redact_personal_data, jobs.deduplicate_lines, jobs.find_near_duplicates, jobs.find_benchmark_passages])
def test_one_row_per_document_with_nulls_around(spark, odd, job):
    assert job(spark, odd).count() == spark.read.parquet(f"{odd}/documents.parquet").count()


def test_pipeline_drops_copies_from_a_similarity_of_0_8(spark, odd):
    words = [f"w{i}" for i in range(60)]
    # Of 56 shingles one changed word replaces 5: 51 / 61 are alike.
    texts = [" ".join(words), " ".join([*words[:30], "other", *words[31:]]), " ".join([*words[:20], "other", *words[21:40], "other", *words[41:]])]
    kept = corpus_pipeline.drop_near_duplicates(spark, frame(spark, texts), odd)
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 2]


def test_pipeline(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.schema == docs.schema
        assert 0 < kept.count() <= docs.count()
    packed = corpus_pipeline.run(spark, odd)
    n = packed.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < n < docs.count()
