"""The allow-list's client pattern language, evaluated with native Spark regexes.

A pattern is the database engine's LIKE syntax: ``%`` matches any run of characters,
``_`` exactly one, ``[abc]`` / ``[a-c]`` one character of a set or range and ``[^...]``
one character outside it. A ``[`` with no closing ``]`` and every other character,
backslash included, match themselves. Spark's own LIKE has no bracket classes and treats
backslash as an escape, so each pattern is translated once into an anchored Java regex
(on the small allow-list side, before any join) and matched with ``regexp_like``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One token of a pattern: a negated class, a class, or any single character.
_TOKEN = r"(?s)\[\^[^\]]+\]|\[[^\]]+\]|."
# One item of a class: a range, or any single character.
_CLASS_ITEM = r"(?s).-.|."
# Longest client length that the length index distinguishes; longer ones share a bucket.
_LENGTH_CAP = 257
# Length of the literal key the substring index joins on.
_KEY_LEN = 3
_SEP = "\u0000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_tokens(pattern) -> Column:
    return F.regexp_extract_all(_col(pattern), F.lit(_TOKEN), 0)


def _class_regex(inner: Column, negated: bool) -> Column:
    """A class as a Java regex. A reversed range such as ``9-0`` holds no character."""
    ranged = lambda x: F.length(x) == 3
    items = F.filter(
        F.regexp_extract_all(inner, F.lit(_CLASS_ITEM), 0), lambda x: ~ranged(x) | (F.substring(x, 1, 1) <= F.substring(x, 3, 1))
    )
    escaped = lambda c: F.when(c.rlike("^[\\x00-\\x7F&&[^0-9A-Za-z]]$"), F.concat(F.lit("\\"), c)).otherwise(c)
    parts = F.transform(
        items, lambda x: F.when(ranged(x), F.concat(escaped(F.substring(x, 1, 1)), F.lit("-"), escaped(F.substring(x, 3, 1)))).otherwise(escaped(x))
    )
    body = F.concat(F.lit("[^" if negated else "["), F.array_join(parts, ""), F.lit("]"))
    return F.when(F.size(items) == 0, F.lit("." if negated else "(?!)")).otherwise(body)


def _token_regex(x: Column) -> Column:
    n = F.length(x)
    return (
        F.when(x == "%", F.lit(".*"))
        .when(x == "_", F.lit("."))
        .when((n > 3) & (F.substring(x, 1, 2) == "[^"), _class_regex(F.substring(x, 3, n - 3), negated=True))
        .when(n > 2, _class_regex(F.substring(x, 2, n - 2), negated=False))
        .when(x.rlike("^[0-9A-Za-z]$"), x)
        .when(x.rlike("^[\\x00-\\x7F]$"), F.concat(F.lit("\\"), x))
        .otherwise(x)
    )


def pattern_regex(pattern) -> Column:
    """Anchored Java regex equivalent to a client pattern."""
    body = F.array_join(F.transform(pattern_tokens(pattern), _token_regex), "")
    return F.concat(F.lit("(?s)\\A"), body, F.lit("\\z"))


def admits(value, regex) -> Column:
    """True when ``value`` matches the translated pattern ``regex`` (a column)."""
    return F.regexp_like(_col(value), _col(regex))


def with_pattern_regex(df: DataFrame, pattern_col: str = "client_pattern", out: str = "pattern_regex") -> DataFrame:
    return df.withColumn(out, pattern_regex(pattern_col))


def with_pattern_match(df: DataFrame, value_col: str, pattern_col: str, out: str = "matches") -> DataFrame:
    """Adds a boolean column: does the row's value match the row's own pattern."""
    return df.withColumn(out, admits(value_col, pattern_regex(pattern_col)))


def _is_literal(x: Column) -> Column:
    return (F.length(x) == 1) & (x != "%") & (x != "_")


def _pieces(text: Column) -> Column:
    """All runs of ``_KEY_LEN`` characters of a text; a shorter text is one piece."""
    size = F.least(F.length(text), F.lit(_KEY_LEN))
    return F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, size))


def _index_keys(patterns: DataFrame) -> DataFrame:
    """Per pattern: the literal texts that every admitted client contains, and its length range.

    ``texts`` is empty when the pattern has no literal character. For those patterns,
    ``min_len`` and ``open_end`` (the pattern holds a ``%``) bound the admitted client lengths.
    """
    tokens = pattern_tokens("client_pattern")
    runs = F.split(
        F.array_join(F.transform(tokens, lambda x: F.when(_is_literal(x), x).otherwise(F.lit(_SEP))), ""),
        _SEP,
    )
    return patterns.select(
        "client_pattern",
        pattern_regex("client_pattern").alias("pattern_regex"),
        F.filter(runs, lambda r: r != "").alias("texts"),
        F.size(F.filter(tokens, lambda x: x != "%")).alias("min_len"),
        F.exists(tokens, lambda x: x == "%").alias("open_end"),
    )


def client_pattern_pairs(patterns: DataFrame, clients: DataFrame) -> DataFrame:
    """Every (client_pattern, client) where the client matches the whole pattern.

    Inputs are distinct ``client_pattern`` and distinct ``client`` values. Rather than
    testing every pair, candidates come from two equi-joins. A pattern with literal text
    joins clients on its rarest piece of up to three characters: the one that the fewest
    clients contain. Patterns made only of wildcards and classes join clients on length.
    Candidates must contain all of the pattern's literal texts before its regex is tried.
    """
    keyed = _index_keys(patterns)
    keyless = keyed.where(F.size("texts") == 0).select(
        "client_pattern",
        "pattern_regex",
        F.explode(
            F.when(F.col("open_end"), F.sequence(F.least(F.col("min_len"), F.lit(_LENGTH_CAP)), F.lit(_LENGTH_CAP))).otherwise(
                F.array(F.least(F.col("min_len"), F.lit(_LENGTH_CAP)))
            )
        ).alias("len_key"),
    )

    c = clients.where(F.col("client").isNotNull())
    n = F.length("client")
    starts = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    short = lambda i: F.transform(F.sequence(F.lit(1), F.lit(_KEY_LEN)), lambda k: F.substring(F.col("client"), i, k))
    grams = c.select("client", F.explode(F.array_distinct(F.flatten(F.transform(starts, short)))).alias("key")).where(F.col("key") != "")
    held = grams.groupBy("key").agg(F.count(F.lit(1)).alias("clients"))
    pieces = keyed.select("client_pattern", F.explode(F.flatten(F.transform("texts", _pieces))).alias("key")).distinct()
    # A piece that no client contains has no count: its pattern matches nothing.
    rarest = (
        pieces.join(held, "key", "left").groupBy("client_pattern")
        .agg(F.min(F.struct(F.coalesce("clients", F.lit(0)).alias("clients"), "key")).alias("best")).select("client_pattern", "best.key")
    )
    by_key = (
        rarest.join(keyed.select("client_pattern", "pattern_regex", "texts"), "client_pattern").join(grams, "key")
        .where(F.forall("texts", lambda t: F.contains(F.col("client"), t))).select("client_pattern", "pattern_regex", "client")
    )

    lengths = c.select("client", F.least(n, F.lit(_LENGTH_CAP)).alias("len_key"))
    by_len = keyless.join(lengths, "len_key").select("client_pattern", "pattern_regex", "client")

    return (
        by_key.unionByName(by_len)
        .where(admits("client", "pattern_regex"))
        .select("client_pattern", "client")
        .distinct()
    )
