"""Connection names of database instances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_INSTANCE = "MSSQLSERVER"


def qualified_instance_label(server_name, domain: str, port) -> "F.Column":
    """``M\\I`` becomes ``M.DOMAIN\\I,PORT``; a bare ``M`` becomes ``M.DOMAIN,PORT``.

    Every backslash gets ``.DOMAIN`` inserted before it; the label is upper-cased and
    cut to 255 characters, the width of the stored label.
    """
    s = F.col(server_name) if isinstance(server_name, str) else server_name
    dotted = "." + domain
    label = F.concat(
        F.replace(s, F.lit("\\"), F.lit(dotted + "\\")),
        F.when(F.instr(s, "\\") == 0, F.lit(dotted)).otherwise(F.lit("")),
        F.lit("," + str(port)),
    )
    return F.substring(F.upper(label), 1, 255)


def qualify_instance_name(df: DataFrame, domain: str, port, column: str = "server_name") -> DataFrame:
    """Adds ``instance_label`` for reports that name instances by connection string."""
    return df.withColumn("instance_label", qualified_instance_label(column, domain, port))


def build_endpoints(hosts: DataFrame) -> DataFrame:
    """``MACHINE[.DOMAIN][\\INSTANCE][,PORT]`` per host row, from the scanned inventory.

    The domain is skipped when NULL or empty, the instance when it is the default one,
    and the port is the text before the first comma of ``tcp_ports`` (none when empty
    or NULL). Nothing is trimmed; the endpoint is upper-cased.
    """
    port = F.substring_index(F.col("tcp_ports"), ",", 1)
    endpoint = F.concat(
        F.col("machine"),
        F.when(F.coalesce(F.col("domain"), F.lit("")) != "", F.concat(F.lit("."), F.col("domain"))).otherwise(
            F.lit("")
        ),
        F.when(F.upper(F.col("instance_name")) != DEFAULT_INSTANCE, F.concat(F.lit("\\"), F.col("instance_name"))).otherwise(
            F.lit("")
        ),
        F.when(F.coalesce(port, F.lit("")) != "", F.concat(F.lit(","), port)).otherwise(F.lit("")),
    )
    return hosts.select("machine", "instance_name", F.upper(endpoint).alias("endpoint"))
