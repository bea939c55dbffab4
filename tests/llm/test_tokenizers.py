"""SentencePiece ids against the library, and token alignment against a plain version that compares all pairs of tokens."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cadenza.llm.sentence_pieces import decode_ids, encode_texts
from cadenza.llm.token_alignment import add_link_counts, align_tokens

BYTE_LEVEL, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Texts made up for these tests.
PARTS = ["a", "b", "e", "t", "h", " ", "  ", " " * 17, "▁", "é", "日", "本", "🙂", "\n", "\t", ".", "the", "ing ", "\x00", "1", "2", "'s", "ß", "и", "<s>", "<0x41>", "<|endoftext|>", "\r", "​", "ا"]
ODD = [None, "", " ", "  ", "a", " a", "a ", "▁", "a▁ b", "hello wonderful world", "x" * 5000, "ab " * 3000, " " * 300]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    return ODD + ["".join(draw.choices(PARTS, k=draw.randint(0, 16))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns that clash with those of the results, and a row that repeats another one."""
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9]], "doc_id long, text string, ids int, pairs string")


def test_ids_and_decoded_texts_equal_the_librarys(docs, texts):
    library = SentencePieceProcessor(model_file=PIECES)
    rows = decode_ids(encode_texts(docs, PIECES), PIECES).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.text == library.decode(expected)


def test_any_ids_decode_like_the_librarys(spark):
    library, draw = SentencePieceProcessor(model_file=PIECES), random.Random(3)
    lists = [draw.choices([*range(300), 28705, 29871, 500, 7000], k=draw.randint(0, 12)) for _ in range(2000)]
    rows = decode_ids(spark.createDataFrame(list(enumerate(lists)), "n int, ids array<int>"), PIECES).collect()
    assert [r.text for r in sorted(rows)] == [library.decode(x) for x in lists]


def plain_alignment(text, library, byte_level):
    """All pairs of tokens (A id, B id) in one group, and the groups."""
    spaced = f" {text}".encode() if text else b""
    b = library.encode(text or "")
    piece = lambda i: bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode()
    if b"".join(map(piece, b)) != spaced:
        return [], []
    letters = dict(zip([*range(33, 127), *range(161, 173), *range(174, 256)], [*range(33, 127), *range(161, 173), *range(174, 256)]))
    others = iter(range(256, 512))
    size = {chr(letters.get(x) or next(others)): 1 for x in range(256)}
    a = byte_level.encode(f" {text}", add_special_tokens=False)
    ends = lambda lengths: [sum(lengths[: i + 1]) for i in range(len(lengths))]
    a_ends = ends([sum(size[c] for c in t) for t in a.tokens])
    b_ends = ends([len(piece(i)) for i in b])
    cuts = sorted(set(a_ends) & set(b_ends))
    groups = [([], []) for _ in cuts]
    for side, (ids, where) in enumerate(((a.ids, a_ends), (b, b_ends))):
        for i, end in zip(ids, where):
            groups[next(g for g, c in enumerate(cuts) if end <= c)][side].append(i)
    return [(x, y) for g in groups for x in g[0] for y in g[1]], groups


def test_alignment_equals_the_plain_one(spark, docs, texts):
    library, byte_level = SentencePieceProcessor(model_file=PIECES), Tokenizer.from_file(BYTE_LEVEL)
    byte_level.encode_special_tokens = True
    short = {i: t for i, t in enumerate(texts) if len(t or "") < 400}
    found = align_tokens(docs.where("length(coalesce(text, '')) < 400"), BYTE_LEVEL, PIECES)
    plain = {i: plain_alignment(t, library, byte_level) if t else ([], []) for i, t in short.items()}
    repeated = [*short, 9]
    held = Counter(pair for i in repeated for pair in set(plain[i][0]))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    for common in (1_000_000, 300, 0):  # all counts sent to the executors, those of usual pairs, none
        rows = add_link_counts(found, common).collect()
        assert sorted(r.doc_id for r in rows) == sorted(repeated)
        for r in rows:
            links, groups = plain[r.doc_id]
            assert (r.n_groups, r.n_links) == (len(groups), len(links))
            assert (r.n_a, r.n_b) == tuple(sum(len(g[side]) for g in groups) for side in (0, 1))
            assert r.groups == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            assert (r.n_best, r.count_sum) == (sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(none, PIECES), PIECES).count() == 0
    assert add_link_counts(align_tokens(none, BYTE_LEVEL, PIECES)).count() == 0
