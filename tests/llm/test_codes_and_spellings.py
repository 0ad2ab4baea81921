"""Vector codes and spelling variants against plain versions; byte pairs against a second library."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from loginwatch.llm import byte_pairs, remembered, spelling, vector_codes

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made up for the tests: white space of all kinds, joined characters, digits and long runs.
ODD_TEXTS = [
    None, "", " ", "\n\n  x", "it's WE'LL 'd", "a b c\x1cd\x85e", "日本語 テスト 12３", "👩‍👩‍👧 ok", "é é ß", "<unk> </s> ▁x",
    "\x00\x01", "tab\t\tend \r\n", "ab" * 20_000, "x" * 30_000, " " * 5_000 + "y", "the the the",
]


def test_byte_pairs_equal_the_other_library(spark, monkeypatch):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 3)
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    other = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(chr(rng.choice([32, 39, 97, 98, 116, 233, 0x4E00, 0x1F600, 48, 10])) for _ in range(200)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = {r.doc_id: r for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == other.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_each_token_is_its_own_rank():
    pairs = byte_pairs.BytePairs(RANKS)
    whole = pairs.model.encode([byte_pairs._characters(t) for t in pairs.tokens])
    assert whole == [[i] for i in range(len(pairs.tokens))]


def test_document_byte_pairs(spark, workdir):
    spark.createDataFrame([(1, "Hello  there"), (2, None)], "doc_id bigint, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r.doc_id: r for r in byte_pairs.document_byte_pairs(spark, workdir).collect()}
    assert got[1].decoded_sha256 == hashlib.sha256(b"Hello  there").hexdigest() and got[1].n_tokens > 1
    assert got[2].n_tokens == 0 and got[2].ids_sha256 == got[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_remembers_and_learns_anew():
    learnt = []
    cache = remembered.Remembered(lambda keys: [learnt.append(k) or k * 2 for k in keys], 2)
    for keys in ([1, 2, 1], [1, 3], [4], [5, 6], [1], [6]):
        assert cache.of(keys) == [2 * k for k in keys]
    assert sorted(learnt) == [1, 1, 2, 3, 4, 5, 6] and len(cache.newer) + len(cache.older) <= 6


# --- vector codes ---------------------------------------------------------------------------


def plain_codes(vectors: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], list[int]]:
    """The codebooks' rule, with every part compared with every entry."""
    whole = {i: np.floor(np.array(v) * 4096).astype(int).reshape(8, -1) for i, v in sorted(vectors.items())}
    books = [[v[p] for v in list(whole.values())[:16]] for p in range(8)]
    def find(p, part):
        return min((int(((part - e) ** 2).sum()), i) for i, e in enumerate(books[p]))
    for _ in range(6):
        for p in range(8):
            held = [[] for _ in books[p]]
            for v in whole.values():
                held[find(p, v[p])[1]].append(v[p])
            books[p] = [np.sum(h, axis=0) // len(h) if h else e for h, e in zip(held, books[p], strict=True)]
    found = {i: [find(p, v[p]) for p in range(8)] for i, v in whole.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, [int(x) for b in books for e in b for x in e]


@pytest.mark.parametrize("kind", ["spread", "ties", "few"])
def test_vector_codes_equal_plain_k_means(spark, workdir, kind):
    rng = random.Random(kind)
    near = [[rng.gauss(0, 0.2) for _ in range(24)] for _ in range(12)]
    draw = {
        "spread": lambda: [x + rng.gauss(0, 0.05) for x in rng.choice(near)],
        "ties": lambda: [rng.choice([0.0, 1 / 4096, 2 / 4096]) for _ in range(24)],
        "few": lambda: [rng.random() for _ in range(24)],
    }[kind]
    vectors = {i * 3: draw() for i in range(5 if kind == "few" else 400)}
    odd = [(1, None), (2, [None] * 24), (4, [float("nan")] * 24), (5, [float("-inf")] + [0.0] * 23), (7, []), (8, [1.0] * 8)]
    rows = [(i, v, None if i % 5 == 0 else i % 5) for i, v in vectors.items()] + [(i, v, 9) for i, v in odd]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(3).write.parquet(f"{workdir}/embeddings.parquet")
    got = {r.vec_id: r for r in vector_codes.vector_codes(spark, workdir).collect()}
    codes, books = plain_codes(vectors)
    assert {i: (r.code, r.error) for i, r in got.items()} == codes | {7: (None, None), 8: (None, None)}
    by_label = Counter()
    for i, (_, error) in codes.items():
        by_label[i % 5] += error
    assert all(got[i].label_error == by_label[i % 5] for i in codes)
    assert {r.codebooks_sha256 for r in got.values()} == {hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()}


def test_vector_codes_of_nothing(spark):
    rows = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_codes.compress_vectors(rows)[0].collect() == []


# --- spelling variants -----------------------------------------------------------------------


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


@pytest.mark.parametrize("crowded", [2, 25, 20_000])
def test_spelling_variants_equal_comparing_all_pairs(spark, crowded):
    rng = random.Random(crowded)
    words = {"".join(rng.choice("abé") for _ in range(rng.choice([7, 7, 8, 8, 9, 12]))) for _ in range(400)}
    words |= {"a" * n for n in range(7, 14)} | {"necessary", "neccessary", "necesary", "nécessary", "becessary"}
    counts = {w: rng.choice([2, 3, 25, 300, 3000, 40_000]) for w in sorted(words)}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), crowded).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_variants(counts) and len(got) == len(counts)


def test_words_with_slips(spark, workdir):
    rng = random.Random(3)
    pool = ["Ähnliche", "straßenbahn", "l'Opération", "WINDOWS", "windows", "abcdefg", "ÀÿÀÿÀÿÀ", "short", "a1b2c3d4e5f6g7", "hello_windows-abcdefgh"]
    texts = [" ".join(rng.choices(pool, k=60)) for _ in range(80)] + [None, "", "x", "q" * 50_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{workdir}/documents.parquet")
    counts = Counter()
    for i, text in enumerate(texts):
        run = ""
        for c in (text or "") + " ":
            if "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ":
                run += c.lower() if c < "\x80" else c
            elif run:
                h = zlib.crc32(f"{i}:{run}".encode())
                counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 31 == 0 else run] += 1
                run = ""
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    got = spelling.document_spellings(spark, workdir).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == plain_variants(counts)


def test_spellings_of_nothing(spark):
    words = spelling.vocabulary(spelling.with_slips(spark.createDataFrame([], "doc_id bigint, text string")))
    assert spelling.spelling_variants(words).collect() == []
