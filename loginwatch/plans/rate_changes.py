"""Hours at which an instance's volume of logins shifted lastingly.

Each instance's hourly counts are held against what is usual at the same hour of the week. The
period is then cut into segments with a steady ratio of the two: the best cut has the least sum of
segment costs and a penalty for each change, and is found exactly over all possible cuts.

Logins are counted by Spark; one instance's work is a series with a number for each hour, whose
length depends on the period and not on the volume.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import MICROS_PER_SECOND, epoch_micros, from_epoch_micros
from loginwatch.session import cut_lineage

MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
HOURS_PER_WEEK = 168
SAME = 1e-6


def usual_counts(counts: np.ndarray) -> np.ndarray:
    """For each hour the mean count of all hours at the same place in the week."""
    place = np.arange(len(counts)) % HOURS_PER_WEEK
    return (np.bincount(place, counts) / np.bincount(place))[place]


def best_cut(counts: np.ndarray, usual: np.ndarray, penalty: float) -> list[int]:
    """First hours of all segments but the first.

    Works from the end: what follows a segment is cut as well as can be. Of equal sums, the one
    with fewer changes wins, then the one that changes earlier.
    """
    n = len(counts)
    logins, expected = np.concatenate(([0.0], np.cumsum(counts))), np.concatenate(([0.0], np.cumsum(usual)))
    cost, changes, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        s, e = logins[ends] - logins[start], expected[ends] - expected[start]
        own = np.where(s > 0, -s * np.log(np.where(s > 0, s, 1) / np.where(s > 0, e, 1)), 0)
        further = ends < n
        total, number = own + cost[ends] + penalty * further, changes[ends] + further
        least = np.flatnonzero(total < total.min() + SAME)
        best = least[np.argmin(number[least])]
        cost[start], changes[start], following[start] = total[best], number[best], ends[best]
    cuts, at = [], int(following[0])
    while at < n:
        cuts.append(at)
        at = int(following[at])
    return cuts


def login_rate_changes(logins: DataFrame, penalty: float = 3) -> DataFrame:
    """Each lasting change with the ratio of logins to the usual number before and after it."""
    hourly = cut_lineage(logins.groupBy("instance", F.floor(epoch_micros("login_time") / MICROS_PER_HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    first, last = hourly.agg(F.min("hour"), F.max("hour")).first()

    def changes(series: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(last - first + 1)
        counts[series["hour"] - first] = series["n"]
        usual = usual_counts(counts)
        edges = [0, *best_cut(counts, usual, penalty), len(counts)]
        rates = [counts[a:b].sum() / usual[a:b].sum() for a, b in zip(edges, edges[1:], strict=False)] if len(edges) > 2 else [0.0]
        rows = {"instance": series["instance"].iloc[0], "hour": [first + at for at in edges[1:-1]], "rate_before": rates[:-1], "rate_after": rates[1:]}
        return pd.DataFrame(rows, columns=["instance", "hour", "rate_before", "rate_after"])

    found = hourly.groupBy("instance").applyInPandas(changes, "instance string, hour bigint, rate_before double, rate_after double")
    return found.select("instance", from_epoch_micros(F.col("hour") * MICROS_PER_HOUR).alias("changed_at"), "rate_before", "rate_after")
