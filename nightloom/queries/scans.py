"""Queries that read each source type in isolation, before any bad-record threshold or merge is applied."""

from pyspark.sql import DataFrame, SparkSession

from nightloom.catalogue import reports
from nightloom.catalogue.documents import CUSTOMERS, MESSAGE_STATUSES
from nightloom.operators import quality
from nightloom.queries.common import TONIGHT, read_valid_records
from nightloom.sources.inputs import Inputs


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid customer documents with their nested schema, dropping undeclared fields."""
    return read_valid_records(CUSTOMERS, spark, data_dir)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message status line into typed fields, adding the reason and failing fields if it is invalid."""
    source = MESSAGE_STATUSES.source
    validated = source.check(source.fetch(Inputs(spark, data_dir))).drop(quality.RAW)
    return validated.withColumnsRenamed(
        {quality.REASON: "reason", quality.BAD_FIELDS: "bad_fields"}
    )


def scan_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uninstall reports, padding short rows and truncating long ones."""
    return read_valid_records(reports.UNINSTALLS, spark, data_dir)


def scan_account_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless reports of all ad accounts, naming columns from each report type's field list."""
    return read_valid_records(reports.AD_REPORTS, spark, data_dir)


def scan_csv_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the UTF-16 encoded review reports."""
    return read_valid_records(reports.STORE_REVIEWS, spark, data_dir)


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 14 raw columns of every zipped mail log."""
    return read_valid_records(reports.MAIL_EVENTS, spark, data_dir)


def scan_daily_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mailing lookup for tonight's run, which loads the file dated two days earlier."""
    source = reports.MAIL_LOOKUP.source
    return quality.get_valid_rows(
        source.check(source.fetch_days(Inputs(spark, data_dir), [TONIGHT]))
    )


def scan_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crash and hang records. Each fetch re-reads its own month and the previous one."""
    return read_valid_records(reports.STORE_CRASHES, spark, data_dir)


def require_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a full extract of the location log, failing if it is empty."""
    return quality.require_rows(Inputs(spark, data_dir).table("location_pings"))


REQUIRE_ROWS_SQL = "SELECT * FROM location_pings"
