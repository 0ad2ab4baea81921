"""loginwatch: fleet-wide detection of unexpected database administrator logins on Spark.

Audit records exported from database servers' event logs are parsed, stripped of
service accounts and known non-administrators, summarised per login and client
machine, and checked against an allow-list of expected administrators and their
recorded attendance. Every step is a DataFrame function, usable in a single run, in a
replay of history, or inside a Structured Streaming query.
"""

__version__ = "0.1.0"
