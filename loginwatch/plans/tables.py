"""The job's inputs as one bundle of lazy DataFrames over a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loginwatch.sources import readers


@dataclass
class FleetTables:
    """Tables of one deployment, each a ``<name>.parquet`` under ``base``.

    Readers are lazy: nothing is scanned until a query runs, and each query only reads
    the columns and rows its plan needs.
    """

    spark: SparkSession
    base: str
    # A landed event table (see ``plans.ingest``) to read instead of the raw export.
    landed_events: str | None = None

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}.parquet"

    @property
    def audit_path(self) -> str:
        return self.path("audit_events")

    @property
    def logon_records_path(self) -> str:
        return self.path("logon_records")

    def audit_events(self, **kwargs) -> DataFrame:
        return readers.read_audit_events(self.spark, self.audit_path, **kwargs)

    def audit_scan(self, **kwargs) -> DataFrame:
        if self.landed_events:
            return readers.scan_audit_events(self.spark, self.landed_events, dated=True, **kwargs)
        return readers.scan_audit_events(self.spark, self.audit_path, **kwargs)

    def raw_audit_events(self) -> DataFrame:
        from loginwatch import schemas

        return readers.read_table(self.spark, self.audit_path, schemas.AUDIT_EVENTS)

    def principals(self) -> DataFrame:
        return readers.read_principals(self.spark, self.path("principals"))

    def group_members(self) -> DataFrame:
        return readers.read_group_members(self.spark, self.path("group_members"))

    def excluded_logins(self) -> DataFrame:
        return readers.read_excluded_logins(self.spark, self.path("excluded_logins"))

    def allow_list(self) -> DataFrame:
        return readers.read_allow_list(self.spark, self.path("allow_list"))

    def raw_allow_list(self) -> DataFrame:
        from loginwatch import schemas

        return readers.read_table(self.spark, self.path("allow_list"), schemas.ALLOW_LIST)

    def attendance(self, first_date=None, last_date=None) -> DataFrame:
        return readers.read_attendance(self.spark, self.path("attendance"), first_date, last_date)

    def hosts(self) -> DataFrame:
        return readers.read_hosts(self.spark, self.path("hosts"))

    def logon_records(self, instances=None) -> DataFrame:
        return readers.read_logon_records(self.spark, self.logon_records_path, instances)
