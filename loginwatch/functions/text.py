"""Alert wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loginwatch.functions.calendar import hms

ALERT_MODULE = "AdminLogins"
ALERT_SEVERITY = "WRN"


def alert_description(client, login, start_sec, finish_sec, attempts) -> Column:
    """The alert sentence; a NULL client makes the whole sentence NULL, as stored."""

    def c(x):
        return F.col(x) if isinstance(x, str) else x

    return F.concat(
        F.lit("Unexpected Login as sysadmin from "),
        c(client),
        F.lit(" client with "),
        c(login),
        F.lit(" login between "),
        hms(c(start_sec)),
        F.lit(" and "),
        hms(c(finish_sec)),
        F.lit(" for "),
        c(attempts).cast("string"),
        F.lit(" times."),
    )
