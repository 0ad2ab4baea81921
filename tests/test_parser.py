"""The successful-login filter and the message parser on hand-written messages.

Every message below is made up for the tests; the keys follow the audit record layout.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loginwatch import schemas
from loginwatch.operators import events

T = dt.datetime(2026, 3, 5, 10, 0, 0, 123456)


def msg(*lines, eol="\n"):
    return "Audit event: audit_schema_version:1" + eol + eol.join(lines) + eol


GOOD = msg(
    "action_id:LGIS",
    "session_server_principal_name:decoy",
    "server_principal_name:corp\\Alice",
    "target_server_principal_name:decoy2",
    "server_instance_name:DB01\\NODE",
    "host_name:ws-17",
    "application_name:app",
)


def parsed(spark, messages):
    rows = [(i, "M1", T, "Application", "MSSQLSERVER", 33205, m, T) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, schemas.AUDIT_EVENTS)
    out = events.parse_audit_messages(events.successful_logins(df))
    return {r.record_id: (r.login, r.instance, r.client) for r in out.collect()}


def test_real_key_not_session_key(spark):
    assert parsed(spark, [GOOD]) == {0: ("corp\\Alice", "DB01\\NODE", "ws-17")}


def test_failed_login_is_dropped(spark):
    assert parsed(spark, [GOOD.replace("LGIS", "LGIF")]) == {}


def test_underscore_is_literal_in_the_filter(spark):
    assert parsed(spark, [GOOD.replace("action_id", "actionXid")]) == {}


def test_other_letter_case_accepted(spark):
    m = GOOD.replace("action_id:LGIS", "ACTION_ID:lgis").replace("host_name", "HOST_NAME")
    m = m.replace("\nserver_principal_name", "\nServer_Principal_Name").replace("server_instance_name", "SERVER_INSTANCE_NAME")
    assert parsed(spark, [m]) == {0: ("corp\\Alice", "DB01\\NODE", "ws-17")}


def test_empty_host_name_is_dropped(spark):
    m = msg("action_id:LGIS", "server_principal_name:a", "server_instance_name:DB", "host_name:", "x:y")
    assert parsed(spark, [m]) == {}


def test_host_before_instance_is_dropped(spark):
    m = msg("action_id:LGIS", "server_principal_name:a", "host_name:ws", "server_instance_name:DB")
    assert parsed(spark, [m]) == {}


def test_last_host_line_wins(spark):
    m = msg("action_id:LGIS", "server_principal_name:a", "server_instance_name:DB", "host_name:first", "host_name:second", "host_name:")
    assert parsed(spark, [m]) == {0: ("a", "DB", "second")}


def test_crlf_values_keep_carriage_return(spark):
    m = msg("action_id:LGIS", "server_principal_name:a", "server_instance_name:DB", "host_name:ws", eol="\r\n")
    assert parsed(spark, [m]) == {0: ("a\r", "DB\r", "ws\r")}


def test_apostrophe_kept(spark):
    m = msg("action_id:LGIS", "server_principal_name:a", "server_instance_name:DB", "host_name:O'BRIEN-PC")
    assert parsed(spark, [m]) == {0: ("a", "DB", "O'BRIEN-PC")}


def test_very_long_message_parses(spark):
    filler = "x" * 100_000
    m = msg("action_id:LGIS", "server_principal_name:a", "statement:" + filler, "server_instance_name:DB", "host_name:ws")
    assert parsed(spark, [m]) == {0: ("a", "DB", "ws")}


def test_null_message_dropped(spark):
    assert parsed(spark, [None]) == {}


def test_normalize_upper_cuts_and_truncates(spark):
    long_login = "l" * 200
    m = msg("action_id:LGIS", "server_principal_name:" + long_login, "server_instance_name:db", "host_name:wsß")
    rows = [(1, "M1", T, "Application", "MSSQLSERVER", 33205, m, T)]
    df = spark.createDataFrame(rows, schemas.AUDIT_EVENTS)
    r = events.login_rows(df).collect()[0]
    assert r.login == "L" * 128
    assert r.client == "WSSS"
    assert r.login_time == dt.datetime(2026, 3, 5, 10, 0, 0)


def test_unparsed_rows_are_the_dropped_ones(spark):
    bad = msg("action_id:LGIS", "server_principal_name:a", "server_instance_name:DB", "host_name:")
    rows = [(i, "M1", T, "Application", "MSSQLSERVER", 33205, m, T) for i, m in enumerate([GOOD, bad])]
    df = events.successful_logins(spark.createDataFrame(rows, schemas.AUDIT_EVENTS))
    assert [r.record_id for r in events.unparsed_audit_messages(df).collect()] == [1]


def brute_parse(message: str):
    """The parse rule applied line by line: keys only after a line feed, any case."""
    lines = message.split("\n")

    def value(i, key):
        line = lines[i]
        return line[len(key):] if line.lower().startswith(key) and len(line) > len(key) else None

    idx = range(1, len(lines))
    hosts = [i for i in idx if value(i, "host_name:") is not None]
    if not hosts:
        return None
    k = max(hosts)
    insts = [i for i in idx if i < k and value(i, "server_instance_name:") is not None]
    if not insts:
        return None
    j = max(insts)
    logins = [i for i in idx if i < j and value(i, "server_principal_name:") is not None]
    if not logins:
        return None
    i = min(logins)
    return value(i, "server_principal_name:"), value(j, "server_instance_name:"), value(k, "host_name:")


_LINE = st.sampled_from(
    ["server_principal_name:", "SERVER_PRINCIPAL_NAME:", "session_server_principal_name:", "server_instance_name:",
     "Server_Instance_Name:", "host_name:", "HOST_NAME:", "x_host_name:", "other:"]
).flatmap(lambda k: st.text(alphabet="ab \r:", max_size=3).map(lambda v: k + v))


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(_LINE, max_size=8).map(lambda ls: "head\n" + "\n".join(ls)), min_size=1, max_size=20))
def test_parser_agrees_with_line_rule(spark, messages):
    rows = [(i, "M1", T, "Application", "MSSQLSERVER", 33205, m, T) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, schemas.AUDIT_EVENTS)
    got = {r.record_id: (r.login, r.instance, r.client) for r in events.parse_audit_messages(df).collect()}
    expected = {i: p for i, m in enumerate(messages) if (p := brute_parse(m)) is not None}
    assert got == expected
