"""The queries over whole tables give one row for each document or page, and none for empty tables."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from loginwatch.llm import decontamination, mixing, quality, sharding, token_files, url_rules

PASSAGE = "one two three four five six seven eight nine ten"
# Made-up documents; the third has no text and the fourth is empty.
DOCUMENTS = [(1, f"So: {PASSAGE}!", "en", "web"), (2, "Fine words", "en", None), (3, None, None, "web"), (4, "", "en", "news"), (5, "Fine words", "en", "web")]
PAGES = [(1, "http://Sub.example.org/es/a?b"), (2, None), (3, "http://example.org/x")]


@pytest.fixture(scope="module", params=["rows", "empty"])
def tables(request, spark, tmp_path_factory):
    folder, full = str(tmp_path_factory.mktemp("tables")), request.param == "rows"
    write = lambda rows, schema, name: spark.createDataFrame(rows if full else [], schema).write.parquet(f"{folder}/{name}.parquet")
    write(DOCUMENTS, "doc_id bigint, text string, lang string, source string", "documents")
    write([(7, PASSAGE), (8, "absent here"), (10, PASSAGE.upper())], "item_id bigint, text string", "benchmark")
    write(PAGES, "page_id bigint, url string", "pages")
    return folder, full


def answers(spark, query, tables, *columns):
    folder, full = tables
    rows = query(spark, folder).select(*columns).collect()
    return {r[0]: tuple(r)[1:] for r in rows} if full and len({r[0] for r in rows}) == len(rows) else len(rows)


def test_contaminated_documents(spark, tables):
    found = answers(spark, decontamination.contaminated_documents, tables, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    clean = hashlib.sha256(b"").hexdigest()
    hit = (11, 10, 2, hashlib.sha256(b"10,7").hexdigest(), True)
    assert found == ({1: hit, 2: (2, 0, 0, clean, False), 3: (0, 0, 0, clean, False), 4: (0, 0, 0, clean, False), 5: (2, 0, 0, clean, False)} if tables[1] else 0)


def test_document_quality(spark, tables):
    found = answers(spark, quality.document_quality, tables, "doc_id", "n_words", "base_failed", "kept")
    assert found == ({i: (n, True, False) for i, n in zip(range(1, 6), (11, 2, 0, 0, 2), strict=True)} if tables[1] else 0)


def test_document_mix_and_shards(spark, tables):
    mix = answers(spark, mixing.document_mix, tables, "doc_id", "size", "source_size", "taken")
    shards = answers(spark, sharding.document_shards, tables, "doc_id", "size", "text_crc32", "shard", "slot")
    if not tables[1]:
        assert mix == shards == 0
        return
    assert {i: m[:2] for i, m in mix.items()} == {1: (11, 13), 2: (2, 2), 3: (0, 13), 4: (0, 0), 5: (2, 13)}
    assert all(0 <= taken <= 2 * size for size, _, taken in mix.values())
    texts = {i: (text or "").encode() for i, text, *_ in DOCUMENTS}
    assert {i: s[0] for i, s in shards.items()} == {i: len(t) + 16 for i, t in texts.items()}
    assert all(shards[i][1] == zlib.crc32(texts[i]) for i in (1, 2, 5)) and all(0 <= s[2] < 40 for s in shards.values())


def test_document_tokens(spark, tables):
    found = answers(spark, token_files.document_tokens, tables, "doc_id", "start", "n_tokens")
    if not tables[1]:
        assert found == 0
        return
    start = 0
    for i in range(1, 6):
        assert found[i][0] == start
        start += found[i][1]
    assert found[3][1] == found[4][1] == 1 and found[2][1] == found[5][1] > 1


def test_page_verdicts(spark, tables):
    found = answers(spark, url_rules.page_verdicts, tables, "page_id", "host", "path", "rule", "verdict")
    expected = {1: ("sub.example.org", "/es/a", "example.org/es/", "block"), 2: ("", "", None, "allow"), 3: ("example.org", "/x", "org/", "allow")}
    assert found == (expected if tables[1] else 0)
