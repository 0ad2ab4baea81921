"""Decontamination, quality rules and url rules against plain versions on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from loginwatch.llm import decontamination, quality, url_rules

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))


def overlap(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for at in range(len(doc) - n + 1):
                if doc[at : at + n] == w[i : i + n]:
                    hit.update(range(at, at + n))
                    found.add(str(item_id))
    return len(doc), len(hit), sorted(found), bool(hit)


def test_overlap_equals_plain_search(spark):
    rng = random.Random(1)
    pool = ["a", "Bé", "c3", "été", "x" * 40]
    say = lambda n: " ".join(rng.choice(pool) for _ in range(n))
    items = [(1, say(14)), (2, say(10)), (3, "c3, Bé!"), (4, None), (5, "?!"), (6, say(25))]
    items += [(7, items[0][1]), (7, items[0][1])]
    docs = [(i, say(rng.randrange(40))) for i in range(40)]
    docs += [(100, "start " + items[0][1].upper().replace("É", "é") + " end"), (101, items[5][1]), (None, items[1][1]), (5, None), (5, ""), (5, ""), (102, "... ---")]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "key bigint, text string, row string, n_hit int")
    got = decontamination.benchmark_overlap(rows, spark.createDataFrame(items, "item_id bigint, text string"))
    assert got.columns == ["key", "n_words", "n_hit", "items", "contaminated"]
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got.collect()) == Counter(
        (i, n, h, tuple(f), c) for i, t in docs for n, h, f, c in [overlap(t, items)]
    )


def test_common_phrases_bring_no_rows_together(spark):
    phrase = "these eight words are part of every text"
    text = lambda i, side: f"{side}{i} {phrase} {side}{i}"
    items = spark.createDataFrame([(i, text(i, "item")) for i in range(100)], "item_id bigint, text string")
    docs = spark.createDataFrame([(i, text(i, "doc")) for i in range(100)] + [(100, "so " + text(7, "item"))], "key bigint, text string")
    marks = decontamination.benchmark_marks(items)
    assert [r.key for r in decontamination.document_prints(docs, marks).collect() if r.prints] == [100]
    assert [tuple(r) for r in decontamination.benchmark_overlap(docs, items).where("contaminated").collect()] == [(100, 11, 10, ["7"], True)]


def test_overlap_without_rows(spark):
    none = spark.createDataFrame([], "key bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.benchmark_overlap(none, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "key bigint, text string")
    assert [tuple(r) for r in decontamination.benchmark_overlap(one, items).collect()] == [(1, 2, 0, [], False)]


def test_dropping_contaminated_rows_keeps_their_columns(spark):
    shared = "one two three four five six seven eight nine ten"
    rows = [(1, f"so {shared}", "a"), (None, shared, "b"), (2, "fine", "c"), (2, "fine", "c"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    left = decontamination.drop_contaminated(docs, spark.createDataFrame([(1, shared)], "item_id bigint, text string"))
    assert left.columns == docs.columns
    assert Counter(map(tuple, left.collect())) == Counter(rows[2:])


def measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    seen, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_plain_counts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["a", "b", "é#", "c\u2003d", "x|y", "\n", "e\x1cf"]) for _ in range(rng.randrange(120))) for _ in range(60)]
    texts += [None, "", " \t\n", "same line\nsame line\n \nother", "w " * 5000]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id bigint, text string, kept boolean")
    for row in quality.quality_report(docs).collect():
        assert tuple(row)[1:6] == measures(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert not (row.base_failed and row.kept)


def test_rule_order_never_changes_a_verdict():
    prose = [" ".join(f"word{i * j % 97}" for j in range(60 + i)) for i in range(1, 40)]
    texts = [quality.Text(t) for t in [*prose, "A! " * 80, "x # y | " * 60, "", "LOUD " + " ".join(f"WORD{chr(65 + i % 26)}{i}" for i in range(80))]]
    plain = [not any(rule(t) for rule in quality.RULES) for t in texts]
    assert any(plain) and not all(plain)
    for sample in (1, 10, 1000):
        cascade = quality.Cascade(sample=sample)
        assert [cascade.keeps(quality.Text(t.text)) for t in texts] == plain


def test_good_rows_keep_their_columns(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, prose, 5), (1, prose, 5), (2, "short", 6), (3, None, 7)], "doc_id bigint, text string, good int")
    left = quality.keep_good(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == [(1, prose, 5)] * 2


def judged(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.translate(ASCII_LOWER)
    fit = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fit, key=lambda r: (len(r[1] + r[2]), len(r[1]), r[0]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_url_rules_equal_a_plain_search(spark):
    rng = random.Random(3)
    labels, folders = ["a", "b", "ab", "org"], ["x", "y", "xy"]
    host = lambda: ".".join(rng.choice(labels) for _ in range(rng.randrange(1, 5)))
    path = lambda: "/" + "/".join(rng.choice(folders) for _ in range(rng.randrange(4)))
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{host()}{path()}{rng.choice(['', '?q=/x', '#/y'])}" for _ in range(400)]
    urls += [None, "", "no url", "http://", "http://A.Org", "http://a.org?x", "x://y://z/", "http://ab.org/x\ny"] + ["http://a.org/x"] * 300
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id bigint, url string, host string, rule string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
    rows = got.collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert tuple(row)[1:] == judged(urls[row.page_id], rules), urls[row.page_id]


def test_url_rules_without_rows(spark):
    pages = spark.createDataFrame([], "page_id bigint, url string")
    none = spark.createDataFrame([], "verdict string, host string, path string")
    assert url_rules.judge_urls(pages, none).count() == 0
    one = spark.createDataFrame([(1, "http://a/b")], "page_id bigint, url string")
    assert [tuple(r) for r in url_rules.judge_urls(one, none).collect()] == [(1, "a", "/b", None, "allow")]
