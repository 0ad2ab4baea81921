"""The catalogue's results restated as DuckDB SQL, for checking the Spark plans.

Each ``*_SQL`` constant is one SELECT over views named like the tables
(``audit_events``, ``principals``, ...). The message and client patterns are the same as in the
Spark code; everything around them is stated in SQL. The test suite runs both and compares
the rows. The shared pieces are common table expressions, composed in dependency order.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-03-16 12:00:00'"
WINDOW_START = "TIMESTAMP '2026-03-15 12:00:00'"
JOB_WINDOW_START = "TIMESTAMP '2026-03-16 11:55:00'"
NOW_SEC = "43200"

_MESSAGE_RX = r"(?is)\nserver_principal_name:([^\n]+).*\nserver_instance_name:([^\n]+).*\nhost_name:([^\n]+)"

_CTE = {
    "audit": """audit AS (
  SELECT DISTINCT ON (machine_name, log_name, record_id) * FROM audit_events
  WHERE event_code = 33205 AND log_name = 'Application'
    AND (provider_name = 'MSSQLSERVER' OR starts_with(provider_name, 'MSSQL$')))""",
    "succ": r"""succ AS (
  SELECT * FROM audit
  WHERE ilike_escape(message, '%action\_id:LGIS%server\_principal\_name:%server\_instance\_name:%host\_name:%', '\'))""",
    "parsed": f"""parsed AS (
  SELECT record_id, machine_name, log_name, time_created,
         regexp_extract(message, '{_MESSAGE_RX}', 1) AS login,
         regexp_extract(message, '{_MESSAGE_RX}', 2) AS instance,
         regexp_extract(message, '{_MESSAGE_RX}', 3) AS client
  FROM succ WHERE regexp_matches(message, '{_MESSAGE_RX}'))""",
    "norm": """norm AS (
  SELECT record_id, machine_name, log_name, date_trunc('second', time_created) AS login_time,
         substr(upper(login), 1, 128) AS login, substr(upper(instance), 1, 256) AS instance,
         substr(upper(client), 1, 256) AS client
  FROM parsed)""",
    "excl": """excl AS (
  SELECT * FROM norm n WHERE NOT EXISTS (SELECT 1 FROM excluded_logins e WHERE upper(e.login) = n.login))""",
    "nagroups": """nagroups AS (
  SELECT server_name, upper(name) AS group_name FROM principals WHERE type = 'G' AND is_sysadmin = 0)""",
    "expanded": """expanded AS (
  SELECT m.server_name, upper(m.permission_path) AS group_name, m.account_name, m.type, m.privilege
  FROM group_members m
  JOIN (SELECT DISTINCT server_name, group_name FROM nagroups) g
    ON g.server_name = m.server_name AND g.group_name = upper(m.permission_path))""",
    "nadirect": """nadirect AS (
  SELECT server_name, upper(name) AS login FROM principals
  WHERE is_sysadmin = 0 AND type NOT IN ('C', 'R', 'G'))""",
    "nagrouplogins": """nagrouplogins AS (
  SELECT server_name, upper(account_name) AS login FROM expanded
  WHERE upper(rtrim(coalesce(privilege, ''))) <> 'ADMIN')""",
    "nonadmin": """nonadmin AS (SELECT * FROM nadirect UNION SELECT * FROM nagrouplogins)""",
    "kept": """kept AS (
  SELECT * FROM excl x
  WHERE NOT EXISTS (SELECT 1 FROM nonadmin n WHERE upper(n.server_name) = x.instance AND n.login = x.login))""",
    "win": f"""win AS (SELECT * FROM kept WHERE login_time >= {WINDOW_START} AND login_time < {AS_OF})""",
    "stats": """stats AS (
  SELECT instance, login, client, min(login_time) AS start_ts, max(login_time) AS finish_ts,
         count(*) AS attempts
  FROM win GROUP BY instance, login, client)""",
    "allow": r"""allow AS (
  SELECT upper(login) AS login, personnel_id, upper(client_pattern) AS client_pattern,
    '(?s)^' || array_to_string(list_transform(
      regexp_extract_all(upper(client_pattern), '(?s)\[\^[^\]]+\]|\[[^\]]+\]|.', 0),
      lambda x: CASE WHEN x = '%' THEN '.*'
                WHEN x = '_' THEN '.'
                WHEN length(x) > 3 AND substr(x, 1, 2) = '[^'
                  THEN '[^' || regexp_replace(substr(x, 3, length(x) - 3), '([\\\[\]^])', '\\\1', 'g') || ']'
                WHEN length(x) > 2
                  THEN '[' || regexp_replace(substr(x, 2, length(x) - 2), '([\\\[\]^])', '\\\1', 'g') || ']'
                WHEN regexp_full_match(x, '[0-9A-Za-z]') THEN x
                WHEN ascii(x) < 128 THEN '\' || x
                ELSE x END), '') || '$' AS rx
  FROM allow_list)""",
    "matched": """matched AS (
  SELECT s.*, a.personnel_id FROM stats s
  LEFT JOIN allow a ON a.login = s.login AND regexp_full_match(s.client, a.rx))""",
    "punches": """punches AS (
  SELECT personnel_id, work_date, minute_of_day, CAST(((minute_of_day % 1440) + 1440) % 1440 * 60 AS INTEGER) AS punch_sec
  FROM attendance)""",
    "daily": """daily AS (
  SELECT personnel_id, work_date, CAST(min(punch_sec) AS INTEGER) AS in_sec, CAST(max(punch_sec) AS INTEGER) AS out_sec
  FROM punches GROUP BY personnel_id, work_date)""",
    "presence": f"""presence AS (
  SELECT personnel_id, work_date, in_sec,
         CAST(CASE WHEN in_sec = out_sec THEN {NOW_SEC} ELSE out_sec END AS INTEGER) AS out_sec
  FROM daily)""",
    "clock": """clock AS (
  SELECT m.*, CAST(extract(hour FROM start_ts) * 3600 + extract(minute FROM start_ts) * 60 + floor(extract(second FROM start_ts)) AS INTEGER) AS start_sec,
         CAST(extract(hour FROM finish_ts) * 3600 + extract(minute FROM finish_ts) * 60 + floor(extract(second FROM finish_ts)) AS INTEGER) AS finish_sec,
         (CAST(start_ts AS DATE) - DATE '1970-01-01') + 492268 AS sn,
         (CAST(finish_ts AS DATE) - DATE '1970-01-01') + 492268 AS fn
  FROM matched m)""",
    "clock2": """clock2 AS (SELECT *, 1 + (33 * sn + 3) // 12053 AS sy, 1 + (33 * fn + 3) // 12053 AS fy FROM clock)""",
    "clock3": """clock3 AS (SELECT *, sn - 365 * (sy - 1) - (8 * sy + 21) // 33 AS sk, fn - 365 * (fy - 1) - (8 * fy + 21) // 33 AS fk FROM clock2)""",
    "clocked": """clocked AS (
  SELECT instance, login, client, start_ts, finish_ts, start_sec, finish_sec,
    printf('%04d/%02d/%02d', sy, CASE WHEN sk < 186 THEN sk // 31 + 1 ELSE (sk - 186) // 30 + 7 END,
           CASE WHEN sk < 186 THEN sk % 31 + 1 ELSE (sk - 186) % 30 + 1 END) AS start_jalali,
    printf('%04d/%02d/%02d', fy, CASE WHEN fk < 186 THEN fk // 31 + 1 ELSE (fk - 186) // 30 + 7 END,
           CASE WHEN fk < 186 THEN fk % 31 + 1 ELSE (fk - 186) % 30 + 1 END) AS finish_jalali,
    attempts, personnel_id
  FROM clock3)""",
    "attached": """attached AS (
  SELECT c.*, p.work_date, p.in_sec, p.out_sec FROM clocked c
  LEFT JOIN presence p ON p.personnel_id = c.personnel_id
   AND p.work_date BETWEEN c.start_jalali AND c.finish_jalali)""",
}

_ORDER = list(_CTE)


def _with(*names: str) -> str:
    """The CTEs ``names`` need, in dependency order, as one WITH clause."""
    deps = {
        "succ": ["audit"],
        "parsed": ["succ"],
        "norm": ["parsed"],
        "excl": ["norm"],
        "expanded": ["nagroups"],
        "nagrouplogins": ["expanded"],
        "nonadmin": ["nadirect", "nagrouplogins"],
        "kept": ["excl", "nonadmin"],
        "win": ["kept"],
        "stats": ["win"],
        "matched": ["stats", "allow"],
        "daily": ["punches"],
        "presence": ["daily"],
        "clock": ["matched"],
        "clock2": ["clock"],
        "clock3": ["clock2"],
        "clocked": ["clock3"],
        "attached": ["clocked", "presence"],
    }
    need: set[str] = set()

    def add(n: str) -> None:
        if n in need:
            return
        for d in deps.get(n, []):
            add(d)
        need.add(n)

    for n in names:
        add(n)
    return "WITH " + ",\n".join(_CTE[n] for n in _ORDER if n in need) + "\n"


_DESCRIPTION = (
    "'Unexpected Login as sysadmin from ' || client || ' client with ' || login || ' login between ' "
    "|| printf('%02d:%02d:%02d', start_sec // 3600, (start_sec // 60) % 60, start_sec % 60) || ' and ' "
    "|| printf('%02d:%02d:%02d', finish_sec // 3600, (finish_sec // 60) % 60, finish_sec % 60) "
    "|| ' for ' || CAST(attempts AS VARCHAR) || ' times.'"
)
_ALERT_COLUMNS = (
    "instance AS event_source, 'AdminLogins' AS module, start_ts AS event_ts, 'WRN' AS severity, "
    f"{_DESCRIPTION} AS description, 1 AS is_sms"
)
_RULE = (
    "personnel_id IS NULL OR (NOT (start_sec BETWEEN in_sec AND out_sec) OR NOT (finish_sec BETWEEN in_sec AND out_sec))"
)
_RULE_ABSENT = f"({_RULE}) OR (personnel_id IS NOT NULL AND (in_sec IS NULL OR out_sec IS NULL))"

READ_AUDIT_EVENTS_SQL = _with("audit") + "SELECT * FROM audit"
WITHIN_LOOKBACK_SQL = _with("audit") + f"SELECT * FROM audit WHERE time_created >= {WINDOW_START} AND time_created < {AS_OF}"
SUCCESSFUL_LOGINS_SQL = _with("succ") + "SELECT * FROM succ"
PARSE_AUDIT_MESSAGES_SQL = _with("parsed") + "SELECT * FROM parsed"
NORMALIZE_LOGINS_SQL = _with("norm") + "SELECT * FROM norm"
DROP_EXCLUDED_LOGINS_SQL = _with("excl") + "SELECT * FROM excl"
DROP_NON_ADMINS_SQL = _with("kept") + "SELECT * FROM kept"
QUARANTINE_UNPARSED_SQL = (
    _with("succ")
    + f"SELECT record_id, machine_name, log_name, time_created, message FROM succ WHERE NOT regexp_matches(message, '{_MESSAGE_RX}')"
)
ACTIVE_INSTANCES_SQL = _with("win") + "SELECT instance, count(*) AS logins FROM win GROUP BY instance"

READ_PRINCIPALS_SQL = "SELECT server_name, principal_id, name, type, is_sysadmin FROM principals"
READ_GROUP_MEMBERS_SQL = "SELECT * FROM group_members"
READ_ALLOW_LIST_SQL = "SELECT upper(login) AS login, personnel_id, upper(client_pattern) AS client_pattern FROM allow_list"
READ_ATTENDANCE_SQL = "SELECT * FROM attendance WHERE work_date BETWEEN '1404/12/10' AND '1405/01/10'"
READ_LOGON_RECORDS_SQL = "SELECT * FROM logon_records WHERE starts_with(instance, 'KAV-')"

NON_ADMIN_PRINCIPALS_SQL = _with("nadirect") + "SELECT * FROM nadirect"
NON_ADMIN_GROUPS_SQL = _with("nagroups") + "SELECT * FROM nagroups"
EXPAND_GROUPS_SQL = _with("expanded") + "SELECT * FROM expanded"
NON_ADMIN_GROUP_LOGINS_SQL = _with("nagrouplogins") + "SELECT * FROM nagrouplogins"
NON_ADMIN_LOGINS_SQL = _with("nonadmin") + "SELECT * FROM nonadmin"

LOGIN_STATS_SQL = _with("stats") + "SELECT * FROM stats"
MATCH_ALLOW_LIST_SQL = _with("matched") + "SELECT * FROM matched"
CLIENT_PATTERN_MATCH_SQL = (
    _with("norm", "allow")
    + "SELECT DISTINCT a.client_pattern, c.client FROM (SELECT DISTINCT client_pattern, rx FROM allow) a "
    "JOIN (SELECT DISTINCT client FROM norm) c ON regexp_full_match(c.client, a.rx)"
)
PUNCH_TIME_SQL = _with("punches") + "SELECT * FROM punches"
DAILY_PRESENCE_SQL = _with("daily") + "SELECT * FROM daily"
CLOSE_OPEN_SHIFT_SQL = _with("presence") + "SELECT * FROM presence"
ATTACH_PRESENCE_SQL = _with("attached") + "SELECT * FROM attached"
UNKNOWN_ADMIN_OR_CLIENT_SQL = (
    _with("attached")
    + "SELECT instance, login, client, start_ts, finish_ts, start_sec, finish_sec, attempts FROM attached WHERE personnel_id IS NULL"
)
OUTSIDE_PRESENCE_SQL = (
    _with("attached")
    + "SELECT instance, login, client, start_ts, finish_ts, start_sec, finish_sec, attempts, personnel_id, work_date, in_sec, out_sec "
    "FROM attached WHERE personnel_id IS NOT NULL AND (NOT (start_sec BETWEEN in_sec AND out_sec) OR NOT (finish_sec BETWEEN in_sec AND out_sec))"
)
DETECTION_ALERTS_SQL = _with("attached") + f"SELECT {_ALERT_COLUMNS} FROM attached WHERE {_RULE}"
ABSENT_ADMIN_ALERTS_SQL = _with("attached") + f"SELECT {_ALERT_COLUMNS} FROM attached WHERE {_RULE_ABSENT}"
DISTINCT_ALERTS_SQL = _with("attached") + f"SELECT DISTINCT {_ALERT_COLUMNS} FROM attached WHERE {_RULE}"
UNKNOWN_ADMIN_ALERTS_SQL = _with("clocked") + f"SELECT {_ALERT_COLUMNS} FROM clocked WHERE personnel_id IS NULL"

TIME_OF_DAY_SQL = (
    "SELECT id, CAST(extract(hour FROM login_time) * 3600 + extract(minute FROM login_time) * 60 "
    "+ floor(extract(second FROM login_time)) AS INTEGER) AS login_sec FROM logon_records"
)
JALALI_DATE_SQL = """WITH a AS (SELECT id, (CAST(login_time AS DATE) - DATE '1970-01-01') + 492268 AS n FROM logon_records),
b AS (SELECT id, n, 1 + (33 * n + 3) // 12053 AS y FROM a),
c AS (SELECT id, y, n - 365 * (y - 1) - (8 * y + 21) // 33 AS k FROM b)
SELECT id, printf('%04d/%02d/%02d', y, CASE WHEN k < 186 THEN k // 31 + 1 ELSE (k - 186) // 30 + 7 END,
                  CASE WHEN k < 186 THEN k % 31 + 1 ELSE (k - 186) % 30 + 1 END) AS login_jalali FROM c"""

_WINDOWS = """windows AS (
  SELECT k.*, make_timestamp(e - 300000000) AS window_start, make_timestamp(e) AS window_end
  FROM kept k, unnest([(epoch_us(login_time) // 240000000 + 1) * 240000000,
                       (epoch_us(login_time) // 240000000 + 2) * 240000000]) AS u(e)
  WHERE e - 300000000 <= epoch_us(login_time))"""
LOOKBACK_WINDOWS_SQL = (
    _with("kept")[:-1]
    + ",\n"
    + _WINDOWS
    + "\nSELECT machine_name, log_name, record_id, instance, login, client, login_time, window_start, window_end FROM windows"
)
WINDOW_ADMIN_LOGIN_COUNTS_SQL = (
    _with("kept")[:-1]
    + ",\n"
    + _WINDOWS
    + "\nSELECT instance, window_end, count(*) AS logins, count(DISTINCT login) AS accounts, count(DISTINCT client) AS clients "
    "FROM windows GROUP BY instance, window_end"
)
DOUBLE_REPORTED_LOGINS_SQL = (
    _with("kept")[:-1]
    + ",\n"
    + _WINDOWS
    + """, per_login AS (SELECT machine_name, log_name, record_id, instance, CAST(login_time AS DATE) AS day, count(*) AS n
              FROM windows GROUP BY ALL)
SELECT instance, day, count(*) AS logins, count(*) FILTER (WHERE n = 2) AS doubled FROM per_login GROUP BY instance, day"""
)

_REPLAY = """windows AS (
  SELECT k.*, make_timestamp(e) AS window_end
  FROM kept k, unnest([(epoch_us(login_time) // 240000000 + 1) * 240000000,
                       (epoch_us(login_time) // 240000000 + 2) * 240000000]) AS u(e)
  WHERE e - 300000000 <= epoch_us(login_time)),
wstats AS (
  SELECT window_end, instance, login, client, min(login_time) AS start_ts, max(login_time) AS finish_ts, count(*) AS attempts
  FROM windows GROUP BY ALL),
wmatched AS (
  SELECT s.*, a.personnel_id FROM wstats s LEFT JOIN allow a ON a.login = s.login AND regexp_full_match(s.client, a.rx)),
wc AS (
  SELECT m.*,
    CAST(extract(hour FROM start_ts) * 3600 + extract(minute FROM start_ts) * 60 + floor(extract(second FROM start_ts)) AS INTEGER) AS start_sec,
    CAST(extract(hour FROM finish_ts) * 3600 + extract(minute FROM finish_ts) * 60 + floor(extract(second FROM finish_ts)) AS INTEGER) AS finish_sec,
    CAST(extract(hour FROM window_end) * 3600 + extract(minute FROM window_end) * 60 + floor(extract(second FROM window_end)) AS INTEGER) AS end_sec,
    (CAST(start_ts AS DATE) - DATE '1970-01-01') + 492268 AS sn,
    (CAST(finish_ts AS DATE) - DATE '1970-01-01') + 492268 AS fn,
    (CAST(window_end AS DATE) - DATE '1970-01-01') + 492268 AS en
  FROM wmatched m),
wc2 AS (SELECT *, 1 + (33 * sn + 3) // 12053 AS sy, 1 + (33 * fn + 3) // 12053 AS fy, 1 + (33 * en + 3) // 12053 AS ey FROM wc),
wc3 AS (SELECT *, sn - 365 * (sy - 1) - (8 * sy + 21) // 33 AS sk, fn - 365 * (fy - 1) - (8 * fy + 21) // 33 AS fk,
               en - 365 * (ey - 1) - (8 * ey + 21) // 33 AS ek FROM wc2),
wcl AS (
  SELECT window_end, instance, login, client, start_ts, finish_ts, start_sec, finish_sec, end_sec, attempts, personnel_id,
    printf('%04d/%02d/%02d', sy, CASE WHEN sk < 186 THEN sk // 31 + 1 ELSE (sk - 186) // 30 + 7 END,
           CASE WHEN sk < 186 THEN sk % 31 + 1 ELSE (sk - 186) % 30 + 1 END) AS start_jalali,
    printf('%04d/%02d/%02d', fy, CASE WHEN fk < 186 THEN fk // 31 + 1 ELSE (fk - 186) // 30 + 7 END,
           CASE WHEN fk < 186 THEN fk % 31 + 1 ELSE (fk - 186) % 30 + 1 END) AS finish_jalali,
    printf('%04d/%02d/%02d', ey, CASE WHEN ek < 186 THEN ek // 31 + 1 ELSE (ek - 186) // 30 + 7 END,
           CASE WHEN ek < 186 THEN ek % 31 + 1 ELSE (ek - 186) % 30 + 1 END) AS end_jalali
  FROM wc3),
wkeys AS (SELECT DISTINCT personnel_id, window_end, start_jalali, finish_jalali, end_jalali, end_sec FROM wcl WHERE personnel_id IS NOT NULL),
wpres AS (
  SELECT k.personnel_id, k.window_end, k.start_jalali, k.finish_jalali, p.work_date,
         min(p.punch_sec) AS in_sec,
         CASE WHEN min(p.punch_sec) = max(p.punch_sec) THEN any_value(k.end_sec) ELSE max(p.punch_sec) END AS out_sec
  FROM wkeys k JOIN punches p ON p.personnel_id = k.personnel_id AND p.work_date BETWEEN k.start_jalali AND k.finish_jalali
  WHERE p.minute_of_day IS NOT NULL
    AND (p.work_date < k.end_jalali OR (p.work_date = k.end_jalali AND p.minute_of_day * 60 <= k.end_sec))
  GROUP BY ALL),
wattached AS (
  SELECT c.*, p.work_date, p.in_sec, p.out_sec FROM wcl c
  LEFT JOIN wpres p ON p.personnel_id = c.personnel_id AND p.window_end = c.window_end
   AND p.start_jalali = c.start_jalali AND p.finish_jalali = c.finish_jalali),
replayed AS (SELECT window_end, """ + _ALERT_COLUMNS + f""" FROM wattached WHERE {_RULE})"""
_REPLAY_WITH = _with("kept", "allow", "punches")[:-1] + ",\n" + _REPLAY + "\n"
REPLAY_UNEXPECTED_ADMIN_LOGINS_SQL = _REPLAY_WITH + "SELECT * FROM replayed"
ALERT_COUNTS_PER_INSTANCE_DAY_SQL = (
    _REPLAY_WITH
    + "SELECT event_source, CAST(window_end AS DATE) AS day, count(*) AS alerts, "
    "count(DISTINCT (event_ts, description)) AS distinct_alerts FROM replayed GROUP BY ALL"
)
STREAM_UNEXPECTED_ADMIN_LOGINS_SQL = (
    _REPLAY_WITH + "SELECT * FROM replayed WHERE window_end <= (SELECT max(login_time) FROM kept) - INTERVAL 1 MINUTE"
)

DUPLICATE_AUDIT_EVENTS_SQL = """SELECT machine_name, log_name, record_id, count(*) AS copies,
  count(DISTINCT (record_id, machine_name, time_created, log_name, provider_name, event_code, message, ingested_at)) = 1 AS identical
FROM audit_events GROUP BY ALL HAVING count(*) > 1"""
LATE_AUDIT_EVENTS_SQL = (
    _with("audit")
    + """, ends AS (SELECT *, make_timestamp(((epoch_us(time_created) + 300000000) // 240000000) * 240000000) AS last_run_end FROM audit)
SELECT machine_name, log_name, record_id, time_created, ingested_at, last_run_end,
       date_diff('second', time_created, ingested_at) AS delay_seconds
FROM ends WHERE ingested_at > last_run_end"""
)
ADMIN_LOGINS_PER_DAY_SQL = (
    _with("kept")
    + "SELECT instance, login, CAST(login_time AS DATE) AS day, count(*) AS logins, count(DISTINCT client) AS clients, "
    "min(login_time) AS first_login, max(login_time) AS last_login FROM kept GROUP BY ALL"
)
SERVICE_ACCOUNT_ACTIVITY_SQL = (
    _with("norm")
    + "SELECT instance, login, CAST(login_time AS DATE) AS day, count(*) AS logins, count(DISTINCT client) AS clients "
    "FROM norm n WHERE EXISTS (SELECT 1 FROM excluded_logins e WHERE upper(e.login) = n.login) GROUP BY ALL"
)
TOP_ADMIN_CLIENTS_SQL = (
    _with("kept")
    + """, c AS (SELECT instance, client, count(*) AS logins FROM kept GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY instance ORDER BY logins DESC, client ASC) AS INTEGER) AS rank FROM c)
SELECT instance, rank, client, logins FROM r WHERE rank <= 3"""
)
FIRST_SEEN_ADMIN_CLIENTS_SQL = (
    _with("kept", "allow")
    + """, s AS (SELECT login, client, min(login_time) AS first_seen, count(*) AS logins FROM kept GROUP BY ALL)
SELECT s.login, s.client, s.first_seen,
  (SELECT min(k.instance) FROM kept k WHERE k.login = s.login AND k.client = s.client AND k.login_time = s.first_seen) AS first_instance,
  s.logins,
  EXISTS (SELECT 1 FROM allow a WHERE a.login = s.login AND regexp_full_match(s.client, a.rx)) AS allowed
FROM s"""
)
UNRESOLVED_ROLE_CHECKS_SQL = (
    _with("kept")
    + """SELECT p.server_name, p.name, p.type,
  (SELECT count(*) FROM kept k WHERE k.instance = upper(p.server_name) AND k.login = upper(p.name)) AS logins
FROM principals p WHERE p.is_sysadmin IS NULL AND p.type NOT IN ('C', 'R')"""
)
STAGED_BATCH_SUMMARY_SQL = """SELECT instance, count(DISTINCT batch_time) AS batches, max(batch_time) AS latest_batch, count(*) AS rows,
  count(*) FILTER (WHERE batch_time < (SELECT max(batch_time) FROM logon_records r WHERE r.instance = l.instance)) AS superseded_rows,
  count(*) FILTER (WHERE client IS NULL) AS null_clients
FROM logon_records l GROUP BY instance"""
PURGE_SUPERSEDED_BATCHES_SQL = """SELECT * FROM logon_records l
WHERE batch_time >= (SELECT max(batch_time) FROM logon_records r WHERE r.instance = l.instance)"""
ALERT_DESCRIPTION_SQL = """WITH s AS (SELECT instance, login, client, min(login_time) AS a, max(login_time) AS b, count(*) AS attempts
  FROM logon_records GROUP BY ALL)
SELECT instance, login, client,
  'Unexpected Login as sysadmin from ' || client || ' client with ' || login || ' login between ' || strftime(a, '%H:%M:%S')
  || ' and ' || strftime(b, '%H:%M:%S') || ' for ' || CAST(attempts AS VARCHAR) || ' times.' AS description FROM s"""
ATTENDANCE_ANOMALIES_SQL = """WITH g AS (
  SELECT personnel_id, work_date, count(*) AS punches, count(minute_of_day) AS nn, count(DISTINCT minute_of_day) AS nd,
         max(minute_of_day) AS mx, min(minute_of_day) AS mn FROM attendance GROUP BY ALL),
f AS (SELECT personnel_id, work_date, punches, nd = 1 AS single_punch, nn > nd AS repeated_punch,
             coalesce(mx >= 1440 OR mn < 0, false) AS past_midnight, punches > nn AS null_punch FROM g)
SELECT * FROM f WHERE single_punch OR repeated_punch OR past_midnight OR null_punch"""
ADMIN_PRESENCE_COVERAGE_SQL = (
    _with("kept")
    + """, ld AS (SELECT DISTINCT a.personnel_id, printf('%04d/%02d/%02d', y,
           CASE WHEN k < 186 THEN k // 31 + 1 ELSE (k - 186) // 30 + 7 END,
           CASE WHEN k < 186 THEN k % 31 + 1 ELSE (k - 186) % 30 + 1 END) AS d
  FROM (SELECT login, n, y, n - 365 * (y - 1) - (8 * y + 21) // 33 AS k
        FROM (SELECT login, n, 1 + (33 * n + 3) // 12053 AS y
              FROM (SELECT login, (CAST(login_time AS DATE) - DATE '1970-01-01') + 492268 AS n FROM kept))) x
  JOIN (SELECT DISTINCT upper(login) AS login, personnel_id FROM allow_list) a ON a.login = x.login),
pd AS (SELECT DISTINCT personnel_id, work_date AS d FROM attendance WHERE minute_of_day IS NOT NULL)
SELECT p.personnel_id,
  (SELECT count(*) FROM ld WHERE ld.personnel_id = p.personnel_id) AS login_days,
  (SELECT count(*) FROM pd WHERE pd.personnel_id = p.personnel_id) AS punch_days,
  (SELECT count(*) FROM ld WHERE ld.personnel_id = p.personnel_id
     AND NOT EXISTS (SELECT 1 FROM pd WHERE pd.personnel_id = ld.personnel_id AND pd.d = ld.d)) AS uncovered_days
FROM (SELECT DISTINCT personnel_id FROM allow_list) p"""
)
QUALIFY_INSTANCE_NAME_SQL = r"""SELECT server_name,
  substr(upper(replace(server_name, '\', '.KAVORIN.TEST\') || CASE WHEN strpos(server_name, '\') = 0 THEN '.KAVORIN.TEST' ELSE '' END || ',49149'), 1, 255) AS instance_label
FROM (SELECT DISTINCT server_name FROM principals)"""
BUILD_ENDPOINTS_SQL = r"""SELECT machine, instance_name, upper(machine
  || CASE WHEN coalesce(domain, '') <> '' THEN '.' || domain ELSE '' END
  || CASE WHEN upper(instance_name) <> 'MSSQLSERVER' THEN '\' || instance_name ELSE '' END
  || CASE WHEN coalesce(split_part(tcp_ports, ',', 1), '') <> '' THEN ',' || split_part(tcp_ports, ',', 1) ELSE '' END) AS endpoint
FROM hosts"""
ALLOW_LIST_ISSUES_SQL = (
    _with("kept")
    + r""", rows AS (SELECT login, personnel_id, client_pattern, count(*) AS n FROM allow_list GROUP BY ALL),
rx AS (SELECT r.*, upper(r.login) AS ul, '(?s)^' || array_to_string(list_transform(
      regexp_extract_all(upper(client_pattern), '(?s)\[\^[^\]]+\]|\[[^\]]+\]|.', 0),
      lambda x: CASE WHEN x = '%' THEN '.*' WHEN x = '_' THEN '.'
                WHEN length(x) > 3 AND substr(x, 1, 2) = '[^'
                  THEN '[^' || regexp_replace(substr(x, 3, length(x) - 3), '([\\\[\]^])', '\\\1', 'g') || ']'
                WHEN length(x) > 2 THEN '[' || regexp_replace(substr(x, 2, length(x) - 2), '([\\\[\]^])', '\\\1', 'g') || ']'
                WHEN regexp_full_match(x, '[0-9A-Za-z]') THEN x WHEN ascii(x) < 128 THEN '\' || x ELSE x END), '') || '$' AS re
  FROM rows r),
flags AS (SELECT login, personnel_id, client_pattern,
  login <> upper(login) OR client_pattern <> upper(client_pattern) AS not_upper, n > 1 AS repeated,
  NOT EXISTS (SELECT 1 FROM kept k WHERE k.login = rx.ul) AS unseen,
  NOT EXISTS (SELECT 1 FROM kept k WHERE k.login = rx.ul AND regexp_full_match(k.client, rx.re)) AS unused FROM rx)
SELECT login, personnel_id, client_pattern, 'not_upper' AS issue FROM flags WHERE not_upper
UNION ALL SELECT login, personnel_id, client_pattern, 'repeated' FROM flags WHERE repeated
UNION ALL SELECT login, personnel_id, client_pattern, 'login_unseen' FROM flags WHERE unseen
UNION ALL SELECT login, personnel_id, client_pattern, 'pattern_unused' FROM flags WHERE NOT unseen AND unused"""
)
OVERLAPPING_ALLOW_PATTERNS_SQL = (
    _with("kept", "allow")
    + """, pats AS (SELECT DISTINCT login, client_pattern, rx FROM allow),
cl AS (SELECT DISTINCT login, client FROM kept),
adm AS (SELECT p.login, p.client_pattern AS pattern, c.client FROM pats p JOIN cl c ON c.login = p.login AND regexp_full_match(c.client, p.rx))
SELECT x.login, x.pattern AS pattern_a, y.pattern AS pattern_b, count(DISTINCT x.client) AS clients
FROM adm x JOIN adm y ON x.login = y.login AND x.client = y.client AND x.pattern < y.pattern GROUP BY ALL"""
)
STAGE_ADMIN_LOGIN_BATCHES_SQL = (
    _with("win")
    + f"""SELECT * FROM logon_records l
WHERE NOT (l.instance IN (SELECT instance FROM win) AND l.batch_time < {WINDOW_START})
UNION ALL
SELECT record_id AS id, {WINDOW_START} AS batch_time, login_time, login, instance, client FROM win"""
)
APPEND_LOGON_RECORDS_SQL = (
    _with("kept")
    + f"""SELECT record_id AS id, {JOB_WINDOW_START} AS batch_time, login_time, login, instance, client FROM kept
WHERE login_time >= {JOB_WINDOW_START} AND login_time < {AS_OF}"""
)
INGEST_AUDIT_EVENTS_SQL = """SELECT DISTINCT ON (machine_name, log_name, record_id) *, CAST(time_created AS DATE) AS event_date,
  coalesce(event_code = 33205 AND log_name = 'Application'
    AND (provider_name = 'MSSQLSERVER' OR starts_with(provider_name, 'MSSQL$')) AND message IS NOT NULL, false) AS usable
FROM audit_events"""

STREAM_ADMIN_LOGINS_SQL = _with("kept") + "SELECT machine_name, log_name, record_id, login_time, login, instance, client FROM kept"

TRANSITIVE_GROUP_MEMBERS_SQL = """WITH RECURSIVE
links AS (SELECT DISTINCT server_name, upper(permission_path) AS g, upper(account_name) AS m FROM group_members
          WHERE upper(permission_path) <> upper(account_name)),
grp AS (SELECT DISTINCT server_name, upper(account_name) AS m FROM group_members WHERE rtrim(type) = 'group'),
walk(server_name, root, m, depth, path) AS (
  SELECT server_name, g, m, 1, [g, m] FROM links
  UNION ALL
  SELECT w.server_name, w.root, l.m, w.depth + 1, list_append(w.path, l.m)
  FROM walk w
  JOIN grp ON grp.server_name = w.server_name AND grp.m = w.m
  JOIN links l ON l.server_name = w.server_name AND l.g = w.m
  WHERE NOT list_contains(w.path, l.m))
SELECT server_name, root AS group_name, m AS account_name, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY ALL"""

ALERT_FIRST_OCCURRENCE_SQL = (
    _REPLAY_WITH
    + "SELECT event_source, module, event_ts, severity, description, is_sms, min(window_end) AS first_window_end, "
    "max(window_end) AS last_window_end, count(*) AS raised FROM replayed GROUP BY ALL"
)

ADMIN_FLEET_SWEEPS_SQL = (
    _with("kept")
    + """, starts AS (SELECT DISTINCT login, login_time AS t FROM kept),
s AS (SELECT a.login, a.t, count(DISTINCT k.instance) AS instances, count(DISTINCT k.client) AS clients, count(*) AS logins
  FROM starts a JOIN kept k ON k.login = a.login AND k.login_time >= a.t AND k.login_time < a.t + INTERVAL 60 MINUTE GROUP BY ALL)
SELECT DISTINCT ON (login) login, t AS sweep_start, instances, clients, logins FROM s ORDER BY login, instances DESC, t"""
)
ADMIN_SESSION_GAPS_SQL = (
    _with("kept")
    + """, times AS (SELECT DISTINCT login, login_time AS t FROM kept),
n AS (SELECT login, t AS gap_start, lead(t) OVER (PARTITION BY login ORDER BY t) AS gap_end, max(t) OVER (PARTITION BY login) AS latest FROM times),
g AS (SELECT *, coalesce(lead(gap_start) OVER (PARTITION BY login ORDER BY gap_start), latest) AS session_end
  FROM n WHERE gap_end > gap_start + INTERVAL 8 HOUR)
SELECT login, gap_start, gap_end, date_diff('second', gap_start, gap_end) AS gap_seconds, session_end,
  (SELECT count(*) FROM kept k WHERE k.login = g.login AND k.login_time BETWEEN g.gap_end AND g.session_end) AS session_logins FROM g"""
)
AUDIT_SILENCES_SQL = (
    _with("audit")
    + """, inst AS (SELECT DISTINCT upper(machine) AS machine, upper(instance_name) AS instance_name FROM hosts),
sent AS (SELECT upper(split_part(machine_name, '.', 1)) AS machine,
    CASE WHEN provider_name = 'MSSQLSERVER' THEN provider_name ELSE upper(substr(provider_name, 7)) END AS instance_name, time_created AS t FROM audit),
seen AS (SELECT machine, instance_name, t FROM inst JOIN sent USING (machine, instance_name)
  UNION ALL SELECT machine, instance_name, (SELECT min(t) FROM sent) FROM inst
  UNION ALL SELECT machine, instance_name, (SELECT max(t) FROM sent) FROM inst),
n AS (SELECT machine, instance_name, t AS silent_from, lead(t) OVER (PARTITION BY machine, instance_name ORDER BY t) AS silent_to FROM seen)
SELECT * FROM n WHERE silent_to > silent_from + INTERVAL 6 HOUR"""
)
_FAILED = rf"""failed AS (
  SELECT date_trunc('second', time_created) AS t, substr(upper(regexp_extract(message, '{_MESSAGE_RX}', 1)), 1, 128) AS login,
         substr(upper(regexp_extract(message, '{_MESSAGE_RX}', 2)), 1, 256) AS instance,
         substr(upper(regexp_extract(message, '{_MESSAGE_RX}', 3)), 1, 256) AS client
  FROM audit WHERE regexp_matches(message, '{_MESSAGE_RX}')
    AND ilike_escape(message, '%action\_id:LGIF%server\_principal\_name:%server\_instance\_name:%host\_name:%', '\'))"""
LOGINS_AFTER_FAILED_ATTEMPTS_SQL = (
    _with("kept")[:-1]
    + ",\n"
    + _FAILED
    + """
SELECT k.record_id, k.machine_name, k.log_name, k.login_time, k.login, k.instance, k.client,
  count(*) AS failures, min(f.t) AS first_failure, count(DISTINCT f.client) AS failed_clients
FROM kept k JOIN failed f ON f.instance = k.instance AND f.login = k.login AND f.t < k.login_time AND f.t >= k.login_time - INTERVAL 1 DAY
GROUP BY ALL"""
)
SYSADMIN_ACCESS_REVIEW_SQL = (
    _with("norm")
    + ", reach AS ("
    + TRANSITIVE_GROUP_MEMBERS_SQL
    + """),
direct AS (SELECT server_name, upper(name) AS login FROM principals WHERE is_sysadmin = 1 AND type NOT IN ('C', 'R', 'G')),
via AS (
  SELECT server_name, account_name AS login FROM reach r WHERE EXISTS (SELECT 1 FROM principals p
    WHERE p.server_name = r.server_name AND upper(p.name) = r.group_name AND p.type = 'G' AND p.is_sysadmin = 1)
  UNION SELECT server_name, upper(account_name) FROM group_members WHERE upper(rtrim(privilege)) = 'ADMIN'),
accounts AS (SELECT * FROM via v WHERE NOT EXISTS (SELECT 1 FROM group_members m
    WHERE m.server_name = v.server_name AND upper(m.account_name) = v.login AND rtrim(m.type) = 'group')),
holders AS (SELECT * FROM direct UNION SELECT * FROM accounts)
SELECT server_name, login, (server_name, login) IN (SELECT (server_name, login) FROM direct) AS direct,
  (server_name, login) IN (SELECT (server_name, login) FROM accounts) AS via_group,
  EXISTS (SELECT 1 FROM allow_list a WHERE upper(a.login) = h.login) AS allow_listed,
  (SELECT count(*) FROM norm n WHERE n.instance = upper(h.server_name) AND n.login = h.login) AS logins,
  (SELECT max(login_time) FROM norm n WHERE n.instance = upper(h.server_name) AND n.login = h.login) AS last_login
FROM holders h"""
)
CATCH_UP_LATE_ALERTS_SQL = (
    _REPLAY_WITH[:-1]
    + """,
late_windows AS (
  SELECT w.window_end, w.instance, w.login, w.client, count(*) AS late_logins
  FROM windows w JOIN audit a USING (machine_name, log_name, record_id)
  WHERE a.ingested_at > make_timestamp(((epoch_us(a.time_created) + 300000000) // 240000000) * 240000000) GROUP BY ALL)
SELECT window_end, """
    + _ALERT_COLUMNS
    + f", late_logins FROM wattached JOIN late_windows USING (window_end, instance, login, client) WHERE {_RULE}"
)
STREAM_FAILED_LOGIN_BURSTS_SQL = (
    _with("audit")[:-1]
    + ",\n"
    + _FAILED
    + """,
w AS (SELECT max(t) - INTERVAL 1 MINUTE AS passed FROM failed),
steps AS (SELECT login, t, coalesce(t > lag(t) OVER (PARTITION BY login ORDER BY t) + INTERVAL 240 MINUTE, true) AS opens FROM failed),
runs AS (SELECT login, t, sum(opens::INT) OVER (PARTITION BY login ORDER BY t) AS run FROM steps),
placed AS (SELECT *, row_number() OVER (PARTITION BY login, run ORDER BY t) AS place, min(t) OVER (PARTITION BY login, run) AS burst_start FROM runs)
SELECT login, burst_start, 'start' AS event, t AS event_time, place AS failures FROM placed, w WHERE place = 3 AND t <= passed
UNION ALL
SELECT login, min(t), 'end', max(t), count(*) FROM runs, w GROUP BY login, run, passed
HAVING count(*) >= 3 AND max(t) + INTERVAL 240 MINUTE < passed"""
)
ACCOUNTS_SHARING_CLIENTS_SQL = (
    _with("excl")
    + """, used AS (SELECT DISTINCT login, client FROM excl),
sizes AS (SELECT login, count(*) AS n FROM used GROUP BY login),
pairs AS (SELECT a.login AS login_a, b.login AS login_b, count(*) AS shared
          FROM used a JOIN used b ON a.client = b.client AND a.login < b.login GROUP BY ALL)
SELECT login_a, login_b, a.n AS clients_a, b.n AS clients_b, shared
FROM pairs JOIN sizes a ON a.login = login_a JOIN sizes b ON b.login = login_b WHERE shared >= 0.5 * (a.n + b.n - shared)"""
)
AUDIT_MESSAGE_TEMPLATES_SQL = (
    _with("parsed")
    + """, shaped AS (
  SELECT *, list_transform(string_split(message, chr(10)), lambda x:
    CASE WHEN x = '' OR starts_with(lower(x), 'action_id:') THEN x
         WHEN regexp_full_match(x, '[A-Za-z0-9_]+:') THEN x
         WHEN regexp_matches(x, '^[A-Za-z0-9_]+:') THEN regexp_extract(x, '^[A-Za-z0-9_]+:') || '*'
         ELSE '*' END) AS lines
  FROM audit WHERE message IS NOT NULL),
named AS (SELECT *, array_to_string(list_filter(lines, lambda x, i: NOT coalesce(x = '*' AND i > 1 AND lines[i - 1] = '*', false)), chr(10)) AS template FROM shaped)
SELECT template, count(*) AS records, count(p.record_id) AS parsed, count(DISTINCT n.machine_name) AS machines,
       min(n.time_created) AS first_seen, max(n.time_created) AS last_seen
FROM named n LEFT JOIN parsed p USING (machine_name, log_name, record_id) GROUP BY template"""
)
PEOPLE_ON_SITE_SQL = (
    _with("kept")
    + """, days AS (SELECT CAST(d AS DATE) AS day, CAST(d AS DATE) - DATE '1970-01-01' + 492268 AS n FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2028-01-01', INTERVAL 1 DAY) s(d)),
years AS (SELECT *, 1 + (33 * n + 3) // 12053 AS y FROM days),
places AS (SELECT *, n - 365 * (y - 1) - (8 * y + 21) // 33 AS k FROM years),
dates AS (SELECT day, printf('%04d/%02d/%02d', y, CASE WHEN k < 186 THEN k // 31 + 1 ELSE (k - 186) // 30 + 7 END,
                             CASE WHEN k < 186 THEN k % 31 + 1 ELSE (k - 186) % 30 + 1 END) AS work_date FROM places),
spans AS (SELECT personnel_id, (day - DATE '1970-01-01') * 1440 AS midnight, min(minute_of_day) AS a,
                 CASE WHEN min(minute_of_day) = max(minute_of_day) THEN greatest(max(minute_of_day), 1439) ELSE max(minute_of_day) END AS b
          FROM attendance JOIN dates USING (work_date) WHERE minute_of_day IS NOT NULL GROUP BY ALL),
present AS (SELECT DISTINCT personnel_id, unnest(range(midnight + a, midnight + b + 1)) AS minute FROM spans),
counted AS (SELECT minute, count(*) AS people, count(*) FILTER (WHERE personnel_id IN (SELECT personnel_id FROM allow_list)) AS admins FROM present GROUP BY minute),
minutes AS (SELECT m.minute, coalesce(people, 0) AS people, coalesce(admins, 0) AS admins
            FROM (SELECT unnest(range(min(minute), max(minute) + 1)) AS minute FROM counted) m LEFT JOIN counted USING (minute)),
marked AS (SELECT *, coalesce(people <> lag(people) OVER o OR admins <> lag(admins) OVER o, true)::INT AS new FROM minutes WINDOW o AS (ORDER BY minute)),
stretches AS (SELECT *, sum(new) OVER (ORDER BY minute) AS stretch FROM marked),
made AS (SELECT epoch_us(login_time) // 60000000 AS minute, count(*) AS n FROM kept GROUP BY ALL)
SELECT make_timestamp(min(minute) * 60000000) AS from_time, make_timestamp((max(minute) + 1) * 60000000) AS to_time,
       people, admins, CAST(coalesce(sum(n), 0) AS BIGINT) AS admin_logins
FROM stretches LEFT JOIN made USING (minute) GROUP BY stretch, people, admins"""
)
# The replay with the proposed entries as its only allow-list.
PROPOSE_ALLOW_LIST_ENTRIES_SQL = (
    _with("kept", "allow", "punches")[:-1].replace("allow AS (", "listed AS (")
    + r""",
places AS (
  SELECT login, client, count(DISTINCT CAST(login_time AS DATE)) AS login_days FROM kept k
  WHERE login IN (SELECT login FROM listed)
    AND NOT EXISTS (SELECT 1 FROM listed a WHERE a.login = k.login AND regexp_full_match(k.client, a.rx)) GROUP BY ALL),
allow AS (SELECT DISTINCT p.login, a.personnel_id, '(?s)' || regexp_escape(p.client) AS rx
          FROM places p JOIN listed a ON a.login = p.login WHERE a.personnel_id IS NOT NULL),
"""
    + _REPLAY
    + f""",
alerts AS (SELECT login, client, count(*) AS alerts FROM wstats GROUP BY ALL),
remaining AS (SELECT login, client, personnel_id, count(*) AS n FROM wattached WHERE {_RULE} GROUP BY ALL)
SELECT DISTINCT p.login, p.client, a.personnel_id, p.login_days, s.alerts, coalesce(r.n, 0) AS alerts_left
FROM places p JOIN allow a ON a.login = p.login JOIN alerts s ON s.login = p.login AND s.client = p.client
LEFT JOIN remaining r ON r.login = p.login AND r.client = p.client AND r.personnel_id = a.personnel_id"""
)
USUAL_INSTANCE_SEQUENCES_SQL = (
    _with("kept")[:-1]
    + """,
visits AS (SELECT login, login_time::DATE AS day, instance, min(login_time) AS t FROM kept GROUP BY ALL),
routes AS (SELECT login, day, list(instance ORDER BY t, instance) AS route FROM visits GROUP BY ALL),
parts AS (
  SELECT login, list_transform(list_filter(range(1, len(route) + 1), lambda i: (m >> (i - 1)) & 1 = 1), lambda i: route[i]) AS instances
  FROM (SELECT login, route, unnest(range(1 << len(route))) AS m FROM routes)),
usual AS (
  SELECT instances, count(*) AS routes, count(DISTINCT login) AS logins FROM parts WHERE len(instances) > 1
  GROUP BY instances HAVING 100 * count(*) >= (SELECT count(*) FROM routes))
SELECT * FROM usual u WHERE NOT EXISTS (
  SELECT 1 FROM usual l WHERE l.routes = u.routes AND len(l.instances) > len(u.instances)
    AND list_filter(l.instances, lambda x: list_contains(u.instances, x)) = u.instances)"""
)
