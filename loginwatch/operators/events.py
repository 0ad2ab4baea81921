"""From raw audit records to normalised login rows.

The steps are ordered cheapest first: the wildcard test (a plain LIKE) rejects most
records before the regex parser runs, and both stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.functions.calendar import ntz, to_datetime, truncate_to_second

LOGIN_WIDTH = 128
NAME_WIDTH = 256

# A successful login that carries the three needed keys in this order, anywhere in the
# text and ignoring case: the wildcard pattern
#   *action_id:LGIS*server_principal_name:*server_instance_name:*host_name:*
# as a search. Lazy gaps find each key's first occurrence in one pass, with no
# lower-cased copy of the message (the keys are ASCII, so ASCII case folding suffices).
_LOGIN_KEYS = ".*?server_principal_name:.*?server_instance_name:.*?host_name:"
SUCCESSFUL_LOGIN_REGEX = "(?is)action_id:LGIS" + _LOGIN_KEYS
FAILED_LOGIN_REGEX = "(?is)action_id:LGIF" + _LOGIN_KEYS

# Keys are matched at a line start and ignoring case; each value runs to the line feed
# and must be non-empty. Group 1 is the first login line followed by an instance line
# and a host line; the greedy gaps make group 2 the last instance line before a
# non-empty host line and group 3 the last non-empty host line.
LOGIN_MESSAGE_REGEX = (
    "(?is)\\nserver_principal_name:([^\\n]+).*\\nserver_instance_name:([^\\n]+).*\\nhost_name:([^\\n]+)"
)
# The same match anchored over the whole message, so that one replacement pass turns a
# parsable message into "login\ninstance\nclient". Values never hold a line feed, so the
# split is exact; the lazy prefix picks the same (leftmost) login line as a search.
_WHOLE_MESSAGE_REGEX = (
    "(?is)\\A.*?\\nserver_principal_name:([^\\n]+).*\\nserver_instance_name:([^\\n]+).*\\nhost_name:([^\\n]+).*\\z"
)


def lookback_bounds(as_of, minutes: int) -> tuple[_dt.datetime, _dt.datetime]:
    """``[as_of - minutes, as_of)``: the window one scheduled run examines."""
    end = to_datetime(as_of)
    return end - _dt.timedelta(minutes=minutes), end


def between_times(col: str, start, end) -> Column:
    return (F.col(col) >= ntz(start)) & (F.col(col) < ntz(end))


def within_lookback(events: DataFrame, as_of, minutes: int = 5, column: str = "time_created") -> DataFrame:
    """Records logged in the look-back window that ends just before ``as_of``.

    Late records keep their logging time and are judged by it.
    """
    start, end = lookback_bounds(as_of, minutes)
    return events.where(between_times(column, start, end))


def successful_logins(events: DataFrame) -> DataFrame:
    """Records whose message shows a successful login followed by the three needed keys."""
    return events.where(F.col("message").rlike(SUCCESSFUL_LOGIN_REGEX))


def failed_logins(events: DataFrame) -> DataFrame:
    """Records whose message shows a failed login followed by the same keys."""
    return events.where(F.col("message").rlike(FAILED_LOGIN_REGEX))


def parse_audit_messages(events: DataFrame) -> DataFrame:
    """Login, server instance and client machine of successful-login records.

    A record parses when a ``server_principal_name`` line is followed by a
    ``server_instance_name`` line and then a ``host_name`` line, each with a non-empty
    value; records that do not parse (for instance an empty host name) are dropped.
    A value keeps a trailing carriage return from CRLF text, and its case and spaces.

    One search decides which records parse; one replacement pass over each of those
    turns the message into its three values, split on the line feed no value holds.
    """
    parts = F.split(F.regexp_replace(F.col("message"), _WHOLE_MESSAGE_REGEX, "$1\n$2\n$3"), "\n", 3)
    return events.where(F.col("message").rlike(LOGIN_MESSAGE_REGEX)).select(
        "record_id",
        "machine_name",
        "log_name",
        "time_created",
        parts[0].alias("login"),
        parts[1].alias("instance"),
        parts[2].alias("client"),
    )


def unparsed_audit_messages(events: DataFrame) -> DataFrame:
    """The successful-login records that :func:`parse_audit_messages` drops."""
    return events.where(~F.col("message").rlike(LOGIN_MESSAGE_REGEX)).select(
        "record_id", "machine_name", "log_name", "time_created", "message"
    )


def normalize_logins(parsed: DataFrame) -> DataFrame:
    """Staging form: whole-second time, upper-case names cut to their stored widths."""
    return parsed.select(
        "record_id",
        "machine_name",
        "log_name",
        truncate_to_second("time_created").alias("login_time"),
        F.substring(F.upper("login"), 1, LOGIN_WIDTH).alias("login"),
        F.substring(F.upper("instance"), 1, NAME_WIDTH).alias("instance"),
        F.substring(F.upper("client"), 1, NAME_WIDTH).alias("client"),
    )


def collapse_copies(rows: DataFrame) -> DataFrame:
    """One row per audit record among rows derived from a record's time and message.

    Copies of a record agree in those, so a hash distinct over the (narrow) derived
    rows is enough; unlike a keyed de-duplication it needs no sort.
    """
    return rows.distinct()


def login_rows(events: DataFrame) -> DataFrame:
    """Successful-login filter, parser and normalisation, in that order."""
    return normalize_logins(parse_audit_messages(successful_logins(events)))


def failed_login_rows(events: DataFrame) -> DataFrame:
    """Failed attempts in the form of :func:`login_rows`."""
    return normalize_logins(parse_audit_messages(failed_logins(events)))


def _excluded_set(excluded: DataFrame) -> DataFrame:
    return excluded.select(F.upper("login").alias("login")).where(F.col("login").isNotNull()).distinct()


def drop_excluded_logins(logins: DataFrame, excluded: DataFrame) -> DataFrame:
    """Removes service-account logins; list entries match ignoring case, untrimmed."""
    return logins.join(_excluded_set(excluded), "login", "left_anti").select(*logins.columns)


def excluded_login_rows(logins: DataFrame, excluded: DataFrame) -> DataFrame:
    """The rows :func:`drop_excluded_logins` removes (service-account activity)."""
    return logins.join(_excluded_set(excluded), "login", "left_semi").select(*logins.columns)
