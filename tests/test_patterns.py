"""Client patterns: the regex translation against a direct matcher, and the pair index."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loginwatch.functions import patterns


def tokens(p: str):
    """Pattern tokens: %, _, [class], [^class] (at least one character), or one character."""
    out, i = [], 0
    while i < len(p):
        m = re.compile(r"\[\^[^\]]+\]|\[[^\]]+\]", re.S).match(p, i)
        if m:
            out.append(m.group(0))
            i = m.end()
        else:
            out.append(p[i])
            i += 1
    return out


def class_set(body: str):
    chars, ranges, i = set(), [], 0
    while i < len(body):
        if i + 2 < len(body) and body[i + 1] == "-":
            ranges.append((body[i], body[i + 2]))
            i += 3
        else:
            chars.add(body[i])
            i += 1
    return lambda c: c in chars or any(a <= c <= b for a, b in ranges)


def brute_match(pattern: str, value: str) -> bool:
    toks = tokens(pattern)

    def go(ti, vi):
        if ti == len(toks):
            return vi == len(value)
        t = toks[ti]
        if t == "%":
            return any(go(ti + 1, k) for k in range(vi, len(value) + 1))
        if vi == len(value):
            return False
        c = value[vi]
        if t == "_":
            ok = True
        elif len(t) > 3 and t.startswith("[^"):
            ok = not class_set(t[2:-1])(c)
        elif len(t) > 2:
            ok = class_set(t[1:-1])(c)
        else:
            ok = t == c
        return ok and go(ti + 1, vi + 1)

    return go(0, 0)


def spark_matches(spark, pairs):
    df = spark.createDataFrame(pairs, "client_pattern string, client string")
    out = patterns.with_pattern_match(df, "client", "client_pattern")
    return [r.matches for r in out.collect()]


CASES = [
    ("WS%", "WS17", True),
    ("WS%", "KIOSK", False),
    ("%", "", True),
    ("", "", True),
    ("_", "", False),
    ("A_C", "ABC", True),
    ("A_C", "AC", False),
    ("TEL-LT-280[^6]", "TEL-LT-2806", False),
    ("TEL-LT-280[^6]", "TEL-LT-2807", True),
    ("OST-LT-432[2-6]", "OST-LT-4324", True),
    ("OST-LT-432[2-6]", "OST-LT-4327", False),
    ("A[B", "A[B", True),
    ("A\\B", "A\\B", True),
    ("A.B", "AXB", False),
    ("A.B", "A.B", True),
    ("(X)+", "(X)+", True),
    ("WS%", "WS1\r", True),
    ("%S5%", "WS5", True),
    ("A B", "A B", True),
    ("A B", "AB", False),
    ("[^]", "^", True),
    ("$^", "$^", True),
]


def test_hand_written_cases(spark):
    got = spark_matches(spark, [(p, v) for p, v, _ in CASES])
    assert got == [e for _, _, e in CASES]
    assert all(brute_match(p, v) == e for p, v, e in CASES)


_CHARS = st.sampled_from(list("AB1-.\\%_ $^(") + ["["])


@st.composite
def pattern_text(draw):
    parts = []
    for _ in range(draw(st.integers(0, 5))):
        kind = draw(st.integers(0, 3))
        if kind == 0:
            parts.append(draw(_CHARS))
        elif kind == 1:
            a, b = sorted(draw(st.sampled_from("AB12")) for _ in range(2))
            neg = "^" if draw(st.booleans()) else ""
            parts.append(f"[{neg}{a}-{b}]")
        elif kind == 2:
            neg = "^" if draw(st.booleans()) else ""
            parts.append("[" + neg + "".join(draw(st.lists(st.sampled_from("AB1.\\$("), min_size=1, max_size=3))) + "]")
        else:
            parts.append(draw(st.sampled_from(["%", "_"])))
    return "".join(parts)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(pattern_text(), st.text(alphabet="AB12-.\\$^( [", max_size=6)), min_size=1, max_size=25))
def test_translation_agrees_with_direct_matcher(spark, pairs):
    assert spark_matches(spark, pairs) == [brute_match(p, v) for p, v in pairs]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(pattern_text(), min_size=1, max_size=8, unique=True),
    st.lists(st.text(alphabet="AB12-.\\$", max_size=7), min_size=1, max_size=12, unique=True),
)
def test_pair_index_finds_every_match(spark, pats, clients):
    pdf = spark.createDataFrame([(p,) for p in pats], "client_pattern string")
    cdf = spark.createDataFrame([(c,) for c in clients], "client string")
    got = {(r.client_pattern, r.client) for r in patterns.client_pattern_pairs(pdf, cdf).collect()}
    expected = {(p, c) for p in pats for c in clients if brute_match(p, c)}
    assert got == expected


def test_pair_index_long_clients_and_literal_free_patterns(spark):
    pats = ["%", "_", "__%", "[A-B]%", "[^A]", "%X%", "_" * 300]
    clients = ["A", "B", "AB", "X" * 300, "Z" * 257, "", "Q" * 300]
    pdf = spark.createDataFrame([(p,) for p in pats], "client_pattern string")
    cdf = spark.createDataFrame([(c,) for c in clients], "client string")
    got = {(r.client_pattern, r.client) for r in patterns.client_pattern_pairs(pdf, cdf).collect()}
    assert got == {(p, c) for p in pats for c in clients if brute_match(p, c)}
