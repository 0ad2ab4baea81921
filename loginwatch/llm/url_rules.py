"""Judges urls by host and path rules with a sort-merge range join.

Host labels are written in reverse order (``org.example.www.``), so a host and all its
subdomains are one interval of sorted keys, and the intervals of any two rules are nested
or apart. Urls and rules are sorted by key; a sweep over them keeps the rules whose
interval is open on a stack, and a url asks only those, the innermost host last.

The sorted order is cut into ranges at a sample of the urls' own keys. A rule goes to every
range that its interval touches. A key that fills several ranges by itself (one very common
host) is cut there too, and its urls are dealt among them by hash, so no host has to fit in
one task.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys sampled for each range: enough to even the ranges out, and a bound on what the
# driver sees.
SAMPLES = 20
DEFAULT = "allow"

# (verdict, host, path)
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def lower_host(host: Column) -> Column:
    """``host`` with A-Z lower-cased and all other letters as they are."""
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return lower_host(host)


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


class OpenRules:
    """The rules whose interval holds the current key, outermost host first."""

    def __init__(self) -> None:
        # Host key, verdict of each path, lengths of the paths.
        self.stack: list[tuple[str, dict[str, str], set[int]]] = []

    def advance(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, path: str, verdict: str) -> None:
        self.advance(key)
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}, set()))
        _, paths, sizes = self.stack[-1]
        sizes.add(len(path))
        # Of two equal rules, blocking wins.
        paths[path] = max(paths.get(path, ""), verdict)

    def find(self, path: str) -> tuple[int, str, str] | None:
        """Length of the host key, path and verdict of the longest rule that fits."""
        best = None
        for key, paths, sizes in self.stack:
            for size in sizes:
                start = path[:size]
                if len(start) == size and start in paths and (best is None or len(key) + size >= best[0] + len(best[1])):
                    best = (len(key), start, paths[start])
        return best


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by range and key, and at equal keys rules come before urls."""
    current, rules = None, OpenRules()
    for batch in batches:
        size, start, verdict = [], [], []
        kept = []
        for i, (part, key, kind, path, said) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "key", "kind", "path", "verdict")), strict=True)):
            if part != current:
                current, rules = part, OpenRules()
            if kind == 0:
                rules.add(key, path, said)
                continue
            rules.advance(key)
            found = rules.find(path)
            kept.append(i)
            size.append(found and found[0])
            start.append(found and found[1])
            verdict.append(found and found[2])
        rows = batch.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("page_id"), rows.column("host"), rows.column("path"), pa.array(size, pa.int32()), pa.array(start, pa.string()), pa.array(verdict, pa.string())],
            ["page_id", "host", "path", "host_size", "rule_path", "verdict"],
        )


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    Reads ``page_id`` and ``url``, and ``verdict``, ``host`` and ``path`` of ``rules``. A rule
    fits its host and all subdomains if the url's path starts with the rule's; the longest
    rule wins, and between rules of one length the one with the longer host. Urls without
    a rule get ``DEFAULT``. A null url, or one without ``://``, has an empty host and path.
    Repeated pages are judged one by one. With no rules, no url has one.
    """
    spark = pages.sparkSession
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn("key", host_key(F.col("host")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64("page_id", "host", "path")
    sample = sorted(r["key"] for r in urls.select("key", order.alias("order")).orderBy("order").limit(SAMPLES * ranges).select("key").collect())
    cuts = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    @F.arrow_udf("struct<low:int,high:int>")
    def span(first: pa.Array, last: pa.Array) -> pa.Array:
        """The ranges that keys from ``first`` to ``last`` can be in."""
        low = [bisect_left(cuts, x) for x in first.to_pylist()]
        high = [bisect_right(cuts, x) for x in last.to_pylist()]
        return pa.StructArray.from_arrays([pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["low", "high"])

    dealt = urls.withColumn("span", span("key", "key")).select(
        (F.col("span.low") + F.pmod(order, F.col("span.high") - F.col("span.low") + 1)).cast("int").alias("part"),
        "key", F.lit(1).alias("kind"), "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"),
    )
    # The last key of a rule's interval: nothing sorts after the highest character.
    keyed = rules.select("verdict", lower_host(F.col("host")).alias("host"), "path").withColumn("key", host_key(F.col("host")))
    opened = keyed.withColumn("span", span("key", F.concat("key", F.lit("\U0010ffff")))).select(
        F.explode(F.sequence("span.low", "span.high")).alias("part"), "key", F.lit(0).alias("kind"),
        F.lit(None).cast(urls.schema["page_id"].dataType).alias("page_id"), "host", "path", "verdict",
    )
    swept = (
        dealt.unionByName(opened).repartition(ranges, "part").sortWithinPartitions("part", "key", "kind")
        .mapInArrow(_sweep, f"page_id {urls.schema['page_id'].dataType.simpleString()}, host string, path string, host_size int, rule_path string, verdict string")
    )
    # A rule's host is the end of the url's host; its key has one dot more.
    named = F.concat(F.expr("right(host, host_size - 1)"), "rule_path")
    return swept.select("page_id", "host", "path", named.alias("rule"), F.coalesce("verdict", F.lit(DEFAULT)).alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the urls of the ``pages`` table."""
    rules = spark.createDataFrame(list(RULES), "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
