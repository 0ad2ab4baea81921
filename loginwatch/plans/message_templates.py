"""Templates of audit messages: what is left of a message when its values are taken out.

A new product version or another language changes the messages' keys or their order, and the
login parser then drops records without a word. Such messages show up as templates of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.operators import events
from loginwatch.sources.readers import RECORD_KEY

# Lines end at line feeds only, so a carriage return is part of a value.
_VALUE = "(?dm)^(?!(?i:action_id):)([A-Za-z0-9_]+:).+$"
_FREE_TEXT = "(?dm)^(?![A-Za-z0-9_]+:).+$"
_STARRED_LINES = r"(?dm)^\*(?:\n\*)+$"


def message_template(message: str) -> Column:
    """The message with ``*`` for each value but that of ``action_id``, and for lines of free text."""
    keys = F.regexp_replace(message, _VALUE, "$1*")
    return F.regexp_replace(F.regexp_replace(keys, _FREE_TEXT, "*"), _STARRED_LINES, "*")


def audit_message_templates(records: DataFrame) -> DataFrame:
    """Each template with its records, how many of them parse as logins, its machines and times.

    Records are first counted by template and machine, so a template that nearly all records
    have is no burden for one task.
    """
    parsed = F.col("message").rlike(events.SUCCESSFUL_LOGIN_REGEX) & F.col("message").rlike(events.LOGIN_MESSAGE_REGEX)
    shaped = records.where("message IS NOT NULL").select(
        *RECORD_KEY, "time_created", message_template("message").alias("template"), parsed.cast("int").alias("parsed")
    )
    by_machine = events.collapse_copies(shaped).groupBy("template", "machine_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("parsed").alias("parsed"), F.min("time_created").alias("first"), F.max("time_created").alias("last")
    )
    return by_machine.groupBy("template").agg(
        F.sum("records").alias("records"),
        F.sum("parsed").alias("parsed"),
        F.count("machine_name").alias("machines"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
