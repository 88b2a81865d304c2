"""Token alignment, periodic runs and vector duplicates against brute force, on rows made up for these tests."""

import collections
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from regflow.llm import token_alignment, vector_duplicates
from regflow.llm.periodic_runs import collapse_runs, find_runs, repeated_words
from tests.conftest import frame


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned(text, a, b):
    """Groups of (A ids, B ids) of one text, token by token."""
    if not text:
        return []
    byte_of = token_alignment.byte_level_alphabet()
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return []
    groups, a_end, b_end, own = [], 0, 0, ([], [])
    a_left, b_left = list(zip(a_ids, a_bytes)), list(zip(b_ids, b_bytes))
    while a_left or b_left:
        side = 0 if a_end <= b_end else 1
        token, data = (a_left, b_left)[side].pop(0)
        own[side].append(token)
        a_end, b_end = (a_end + len(data), b_end) if side == 0 else (a_end, b_end + len(data))
        if a_end == b_end:
            groups.append(own)
            own = ([], [])
    return groups


def test_alignment_equals_tokens_taken_one_by_one(spark, tokenizers, monkeypatch):
    # Small runs, so that several are merged, in rounds, and given back by several tasks.
    monkeypatch.setattr(token_alignment, "RUN", 500)
    monkeypatch.setattr(token_alignment, "FAN_IN", 3)
    monkeypatch.setattr(token_alignment, "RUNS_A_TASK", 2)
    rng = random.Random(3)
    odd = [None, "", " ", "   ", "a\nb ", "\n\n x", "tab\there", "a\r\nb\r c", "a▁b", "<s> <|endoftext|> </s>", "\xa0x  y", "日本 é", "a\x1c b", "ab" * 900,
           "x" * 5000, "the " * 700]
    odd += ["".join(rng.choice(" \n\t\r a'bc1▁<>é\xa0.;日") for _ in range(rng.randint(1, 40))) for _ in range(300)]
    common = ["the", "training", "of", "tokenizers", "isn't", "unbelievably", "1234567", "Zürich", "the"]
    texts = odd + [" ".join(rng.choices(common, k=rng.randint(1, 60))) for _ in range(900)]
    ids = [None, 5, 5, *range(len(texts) - 3)]
    a, b = Tokenizer.from_str(tokenizers[0]), sentencepiece.SentencePieceProcessor(model_proto=tokenizers[1])
    a.encode_special_tokens = True
    groups = [aligned(t, a, b) for t in texts]
    links = [collections.Counter((x, y) for xs, ys in g for x in xs for y in ys) for g in groups]
    counts = collections.Counter(pair for own in links for pair in own)
    most = collections.defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    expected = collections.Counter(
        (i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()),
         sum(n for p, n in own.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in own.items()),
         ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g))
        for i, g, own in zip(ids, groups, links))
    docs = frame(spark, list(zip(ids, texts, ids)), "doc_id long, text string, run long").repartition(3)
    assert collections.Counter(map(tuple, token_alignment.align_documents(docs, *tokenizers).collect())) == expected


def test_alignment_forgets_pieces_beyond_its_cache(tokenizers):
    texts = ["one two three", "three four five six", "one six"]
    small = token_alignment.Aligner(*tokenizers, cached_pieces=2)
    large = token_alignment.Aligner(*tokenizers)
    for text in texts * 2:
        few, many = small.align([text]), large.align([text])
        assert few[0] == many[0] and (few[1] == many[1]).all() and sorted(few[2]) == sorted(many[2])


def test_alignment_of_an_empty_table(spark, tokenizers):
    assert token_alignment.align_documents(frame(spark, [], "doc_id long, text string"), *tokenizers).collect() == []


def plain_runs(words):
    """Every run by its definition."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            stretch = words[start:start + length]
            if length >= max(6, 4 * q) and not any(stretch[p:] == stretch[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randint(0, 70))]
    for _ in range(rng.randint(0, 2)):
        if words:
            a, p = rng.randrange(len(words)), rng.randint(1, 12)
            words = [w if i < a + p else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_equal_their_definition():
    rng = random.Random(4)
    for _ in range(3000):
        words = periodic_words(rng)
        assert list(map(tuple, find_runs(np.array(words, "i8")).tolist())) == plain_runs(words)
    assert find_runs(np.tile(np.arange(300), 1000)).tolist() == [[0, 300000, 300]]


def test_collapsed_texts(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "ha " * 9, "ha ha ha", "a\x0bb " * 5, "A a " * 3, "  x " * 4] + [
        rng.choice([" ", "\n", "  "]).join("wxyzé"[w] for w in periodic_words(rng)) for _ in range(600)]
    ids = [None, 3, 3, *range(len(texts) - 3)]
    expected = collections.Counter()
    for i, text in zip(ids, texts):
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert set(np.flatnonzero(repeated_words(np.array(runs, "i8").reshape(-1, 3), len(words)))) == dropped
        expected[i, tuple(runs), b" ".join(w for k, w in enumerate(words) if k not in dropped).decode()] += 1
    docs = frame(spark, list(zip(ids, texts, texts)), "doc_id long, text string, runs string")
    assert collections.Counter((r[0], tuple(map(tuple, r[1])), r[2]) for r in collapse_runs(docs).collect()) == expected
    assert collapse_runs(docs.limit(0)).collect() == []


def linked_by_brute_force(ids, rows, cosine):
    near = np.array([[(x * y).sum() / np.sqrt((x * x).sum() * (y * y).sum()) >= cosine for y in rows] for x in rows])
    component = np.array(ids)
    for _ in ids:
        component = np.array([component[n].min() for n in near])
    return {i: (int(n.sum()) - 1, int(c)) for i, n, c in zip(ids, near, component)}


@pytest.mark.parametrize("dimensions", [3, 24])
def test_vector_duplicates_equal_all_pairs(spark, monkeypatch, dimensions):
    monkeypatch.setattr(vector_duplicates, "BLOCK", 60)  # several groups of lists, and lists that take several blocks
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(420, dimensions)).astype("f4")
    rows[100:250] = rows[100] + rng.normal(size=(150, dimensions)) * 0.02  # one large group of near copies
    rows[250:300] = rows[250]  # one very common vector
    for i in range(300, 360):  # pairs around the threshold
        rows[i] = rows[i - 300] + rng.normal(size=dimensions) * np.linalg.norm(rows[i - 300]) * 0.45 / dimensions**0.5
    rows[360:] *= np.float32(1e18)
    ids = rng.permutation(1000)[:len(rows)].tolist()
    table = [(i, v.tolist(), 1) for i, v in zip(ids, rows)]
    odd = [(2000, None, 1), (2001, [1.0, None], 1), (2002, [float("nan")] * dimensions, 1), (2003, [0.0] * dimensions, 1), (2004, [], 1)]
    found = vector_duplicates.near_duplicate_vectors(frame(spark, table + odd + table[:3], "vec_id long, embedding array<float>, node int")).collect()
    expected = linked_by_brute_force(ids, rows.astype("f8"), 0.9) | {i: (0, i) for i in range(2000, 2005)}
    assert len(found) == len(expected) and {r[0]: (r[1], r[2]) for r in found} == expected


def test_vectors_of_several_lengths_without_ids_or_rows(spark):
    schema = "vec_id long, embedding array<double>"
    table = [(None, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [1.0, 0.1]), (2, [1.0, 0.0, 0.0]), (1, [-1.0, 0.0]), (None, [0.0, 5.0])]
    found = vector_duplicates.near_duplicate_vectors(frame(spark, table, schema)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(None, 2, 3), (4, 2, 3), (3, 2, 3), (2, 0, 2), (1, 0, 1), (None, 0, None)], key=repr)
    assert vector_duplicates.near_duplicate_vectors(frame(spark, [], schema)).collect() == []
