"""Classifiers on held-out rows; chat and token formats by exact round trips."""

from __future__ import annotations

import io
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loginwatch.llm import chat, labelled, language, mixing, token_files, toxicity

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the tests: texts that imitate markers, and characters that tokenizers treat specially.
ODD_TEXTS = [
    None, "", " ", "\n\n", "  two  spaces ", "<|turn|>user<|text|>x<|end|>", "<\\|end|>", "<\\\\|", "<", "|x", "</s>[INST] ok [/INST]",
    "é ê\u0301 ß İ Σς", "日本語 テスト", "👩‍👩‍👧 ok", "it's I'LL", "<|ENDOFTEXT|> <|endoftext|>x", "a\u00a0b\u2003c", "tab\tnew\r\nline", "\x01 a\x01b", "x" * 3000, "\u0301a",
]


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(8)
    say = lambda bad: " ".join([f"w{rng.randrange(300)}" for _ in range(30)] + (["Nasty!"] if bad else []))
    rows = [(i, say(i % 4 == 0), "x") for i in range(800)] + [(9000, None, "x"), (9001, "", "x"), (None, "nasty", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 800]
    assert {r.doc_id for r in held} == {i for i in range(800) if zlib.crc32(str(i).encode()) % 5 == 0}
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.99 * len(held)


def test_factors_learn_a_pair():
    """Two words that are bad together and harmless alone."""
    rng = np.random.default_rng(9)
    docs, labels = [], []
    for _ in range(2000):
        has = rng.random(2) < 0.5
        docs.append(np.array([w for w, h in zip((1, 2), has, strict=True) if h] + [3 + rng.integers(5)], np.uint64))
        labels.append(float(has.all()))
    model = toxicity.fit(docs, np.array(labels))
    low, low_too, high = model.score(np.array([1, 2, 1, 2], np.uint64), np.array([0, 1, 2, 2]), 3)
    assert max(low, low_too) < 0.5 < high


@pytest.mark.parametrize("alone", [0.5, 0.65])
def test_pair_is_found_among_thousands_of_words(alone):
    """A word (neutral, or a mild insult) that is bad only with another one, which is neutral."""
    rng = np.random.default_rng(3)
    docs, labels = [], []
    for _ in range(3000):
        a, b = rng.random(2) < 0.4
        bad = rng.random() < 0.97 if a and b else rng.random() < (alone - 0.4 * 0.97) / 0.6 if a else rng.random() < 0.19 if b else rng.random() < 0.5
        docs.append(np.unique(np.concatenate(([1] * int(a), [2] * int(b), 10 + rng.integers(4000, size=60)))).astype(np.uint64))
        labels.append(float(bad))
    model = toxicity.fit(docs, np.array(labels))
    assert {1, 2} <= set(model.terms.tolist()) and len(model.terms) < 40
    only_a, only_b, both = model.score(np.array([1, 2, 1, 2], np.uint64), np.array([0, 1, 2, 2]), 3)
    assert both > 0.8 and only_b < 0.5 and both > only_a + 0.2


def test_sample_takes_the_same_rows_of_each_value(spark):
    rows = spark.range(20_000).selectExpr("id AS doc_id", "if(id % 100 = 0, 'rare', 'hot') AS lang", "'x' AS range")
    got = [sorted(labelled.sample_rows(rows.repartition(n), "lang", 500).collect()) for n in (3, 7)]
    assert got[0] == got[1] and Counter(r.lang for r in got[0]) == {"hot": 500, "rare": sum(zlib.crc32(str(i).encode()) % 5 > 0 for i in range(0, 20_000, 100))}
    assert rows.columns == ["doc_id", "lang", "range"]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_toxicity_without_both_classes(spark, labels):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id bigint, text string")
    marked = spark.createDataFrame([(i + 1, x) for i, x in enumerate(labels)], "doc_id bigint, toxic int")
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, marked)).collect())


def test_forward_pass_sums_all_cuts():
    pieces = ["a", "b", "ab", "ba", "aba"]
    hashes = np.sort(language.piece_hashes(pieces))
    chance = {int(h): p for h, p in zip(language.piece_hashes(pieces), (0.1, 0.2, 0.3, 0.15, 0.25), strict=True)}
    rows = np.array([[chance[int(h)]] for h in hashes] + [[0.0]])

    def plain(word):
        if not word:
            return 1.0
        cuts = 0.0
        for n in range(1, len(word) + 1):
            p = chance.get(int(language.piece_hashes([word[:n]])[0]), 0.0) + (language.FLOOR if n == 1 else 0)
            cuts += p * plain(word[n:])
        return cuts

    words = ["ababa", "bbaab", "aaxab"]
    got = np.exp(language.Lattice(words, hashes).forward(rows)[-1][:, 0])
    assert np.allclose(got, [plain(w) for w in words], rtol=1e-12)


def test_long_words_count_to_their_end():
    pieces = language.read_pieces(PIECES)
    assert max(map(len, pieces)) > 8
    model = language.fit(pieces, {"de": {"▁" + "schung" * 20: 3, "▁ein": 5}, "fr": {"▁" + "eauque" * 20: 3, "▁ment": 5}})
    same = "▁" + "x" * 30
    scores = model.word_scores([same + "schung" * 500, same + "eauque" * 500])
    assert np.isfinite(scores).all() and scores.argmax(axis=1).tolist() == [0, 1]
    assert abs(scores[0, 0] - scores[0, 1]) > 500


def test_stretches_score_like_whole_words(monkeypatch):
    pieces = language.read_pieces(PIECES)
    model = language.fit(pieces, {"de": {"▁schung": 3, "▁ein": 5}, "fr": {"▁eauque": 3, "▁ment": 5}})
    rng = random.Random(12)
    words = ["▁" + "".join(rng.choice("schungeaumt") for _ in range(n)) for n in [*range(70), 300]]
    whole = model.word_scores(words)
    monkeypatch.setattr(language, "STRETCH", 24)
    assert np.allclose(model.word_scores(words), whole, rtol=1e-12)


def test_languages_on_held_out_rows(spark):
    rng = random.Random(10)
    parts = {"en": ["the", "ing", "tion", "and", "wh"], "de": ["sch", "ung", "ein", "keit", "ü"], "fr": ["eau", "que", "ment", "é", "ou"]}
    say = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(25))
    rows = [(i, say(lang), lang) for i in range(400) for lang in [sorted(parts)[i % 3]]]
    rows += [(1000, None, "en"), (1001, "12 !?", "en"), (1002, "", None), (None, say("de"), None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {r.doc_id: r for r in language.predict_languages(docs, language.train_languages(docs, PIECES)).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert all(got[i].lang_pred == "und" for i in (1000, 1001, 1002)) and got[None].lang_pred == "de"
    held = [(i, lang) for i, _, lang in rows if i is not None and i < 400 and got[i].held_out]
    assert held and all(got[i].lang_pred == lang for i, lang in held)


def test_languages_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "word", None)], "doc_id bigint, text string, lang string")
    assert [r.lang_pred for r in language.predict_languages(docs, language.train_languages(docs, PIECES)).collect()] == ["und"]


def test_chat_round_trip(spark):
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(ODD_TEXTS + ODD_TEXTS[::-1])]
    turns += [(2, 0, None, "x"), (2, None, "assistant", "y"), (2, 1, "a<|b", "z"), (2, 1, "a<|b", "z"), (None, 0, "assistant", "w")]
    rows = spark.createDataFrame([(*t, 5) for t in turns], "conv_id bigint, turn bigint, role string, text string, ids int")
    formatted = {r.conv_id: r for r in chat.format_conversations(rows, BYTE_BPE).collect()}
    tokenizer = chat.chat_tokenizer(BYTE_BPE)
    said = lambda conv: sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv))
    for conv, row in formatted.items():
        assert chat.read_turns(row.formatted) == [t[1:] for t in said(conv)]
        learnt = chat.read_loss_text(tokenizer, np.array(row.ids), np.array(row.loss))
        assert learnt == "".join(x for _, role, x in said(conv) if role == "assistant")
        assert tokenizer.decode(row.ids, skip_special_tokens=False) == row.formatted


@pytest.mark.parametrize("path", [WORD_BPE, BYTE_BPE])
def test_word_encoder_equals_encoding_whole_texts(path):
    tokenizer, rng = Tokenizer.from_file(path), random.Random(11)
    chars = "aB.,'!é\u0301Σ \n\t\x01<|>1٣日"
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(chars) for _ in range(rng.randrange(60))) for _ in range(500)]
    encoder = token_files.WordEncoder(tokenizer)
    assert encoder.by_word == (path == WORD_BPE)
    for _ in range(2):
        got = [np.frombuffer(ids, encoder.kind).tolist() for ids in encoder.encode(texts)]
        assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_token_files_round_trip(spark, workdir):
    rows = [(i * 37 % 101 - 5, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part string")
    files = token_files.write_token_files(docs, WORD_BPE, f"file://{workdir}/tokens")
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(WORD_BPE)
    want = {(i, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes())) for i, t, _ in rows}
    assert len(got) == len(rows) and {(r.doc_id, r.ids_crc32) for r in got} == want
    assert [r.doc_id for r in got] == sorted((i for i, *_ in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(len(got))]
    # A later session finds the files again, whatever else lies beside them.
    with open(f"{workdir}/tokens/stopped.zst", "wb") as left:
        left.write(b"half a file")
    found = sorted(token_files.read_token_files(token_files.stored_token_files(spark, f"file://{workdir}/tokens")).collect(), key=lambda r: r.start)
    assert found == got and {r.path for r in got} == {r.path for r in files.collect()}
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), WORD_BPE, f"file://{workdir}/none")).count() == 0


def test_stored_tokens_keep_the_training_order(spark, workdir):
    rows = [(i, "ab"[i % 2], f"w{i} " * (1 + i % 5)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("_metadata", F.lit(1))
    corpus_pipeline.mixed_documents(spark, docs, workdir).write.parquet(f"{workdir}/mixed")
    stored = spark.read.parquet(f"{workdir}/mixed")
    got = sorted(corpus_pipeline.stored_tokens(spark, stored, workdir).collect(), key=lambda r: r.start)
    plan = mixing.mixing_plan(docs).select("doc_id", F.explode("due").alias("at"))
    want = [r.doc_id for r in plan.orderBy("at", F.xxhash64("doc_id")).collect()]
    assert len(want) > len(set(want)) and [r.doc_id for r in got] == want


def test_one_document_is_read_alone_and_damage_is_found():
    out = io.BytesIO()
    out.close, content = (lambda: None), [np.arange(n, dtype="<u2").tobytes() for n in (3, 0, 5000)]
    writer = token_files.TokenWriter(out, 2)
    for i, ids in enumerate(content):
        writer.add(i, ids)
    writer.close()
    raw = out.getvalue()
    reader = token_files.TokenReader(io.BytesIO(raw))
    assert reader.read(2).tolist() == list(range(5000)) and reader.read(1).tolist() == []
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(raw), read_across_frames=True).read()
    assert plain == b"".join(content)
    broken = bytearray(raw)
    broken[int(reader.start[2]) + 40] ^= 1
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenReader(io.BytesIO(bytes(broken))).read(2)
