"""Load jobs for the document collections, and data quality reports on their dumps.

Each load applies all dumps of one collection, oldest first, and returns the final table flattened.
"""

from pyspark.sql import DataFrame, SparkSession

from nightloom.analytics.dumps import (
    find_invalid_documents,
    check_dump_error_budgets,
    detect_schema_drift,
)
from nightloom.catalogue import documents
from nightloom.catalogue.documents import (
    DOCUMENT_ERROR_BUDGETS,
    DOCUMENT_SCHEMAS,
    GATEWAYS,
)
from nightloom.operators.merge import union_by_name
from nightloom.operators.reshape import flatten_groups, flatten_repeated
from nightloom.plans.refresh import export_cleaned_rows
from nightloom.queries.common import load_all, create_warehouse, pick
from nightloom.session import rebalance_scan
from nightloom.sources.inputs import Inputs


def merchant_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh merchants from the last accepted dump and return one row per category field value."""
    (merchants_df,) = load_all(documents.MERCHANTS, spark, data_dir)
    categories_df = flatten_repeated(merchants_df, "catInfo", {"key": "category_key"})
    fields_df = flatten_repeated(categories_df, "fields", {"key": "field_key"})
    return pick(
        fields_df.selectExpr(
            "*", "redemptionAddress.*", "explode_outer(`values`) AS field_value"
        ),
        """merchantid name isactive ispublished createdat lastupdateat description citytown pincode latitude
           longitude category_key isprimary field_key field_value""",
    )


def customer_profiles_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customer profiles by id and return one row per address."""
    (customers_df,) = load_all(documents.CUSTOMERS, spark, data_dir)
    addresses_df = flatten_groups(
        flatten_repeated(customers_df, "addresses", position="address_pos"), ["dob"]
    )
    device_ids_expr = "if(size(array_compact(deviceIds)) > 0, array_join(deviceIds, '|'), NULL) AS device_ids"
    return pick(
        addresses_df.selectExpr("*", device_ids_expr),
        """customerid extract_date name gender dob_day dob_month dob_year isdeleted createdat lastmodifiedat
           device_ids address_pos city pincode isprimary""",
    )


def categories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert categories by their unwrapped object id."""
    (categories_df,) = load_all(documents.CATEGORIES, spark, data_dir)
    renamed_df = categories_df.withColumnRenamed("_id", "category_id")
    return pick(
        renamed_df,
        "category_id extract_date name displayname path vertical sortorder isactive",
    )


def offers_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert offers by id if any of their four change timestamps is at or after the lower bound."""
    (offers_df,) = load_all(documents.OFFERS, spark, data_dir)
    enriched_df = offers_df.selectExpr(
        "*",
        "_id AS offer_id",
        "coalesce(array_size(updateHistory), 0) AS history_count",
    )
    return pick(
        enriched_df, "offer_id extract_date title createdtime updatetime history_count"
    )


def messages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages by id, normalizing wrapped and float-formatted integers to exact values."""
    (messages_df,) = load_all(documents.MESSAGES, spark, data_dir)
    return pick(
        flatten_groups(
            messages_df.withColumnsRenamed({"_id": "message_id", "smsWrapper": "sms"}),
            ["sms"],
        ),
        """message_id extract_date communicationid userid communicationmedium lifecyclestatus statusmessage
           createdat updatedat sms_content sms_messageid""",
    )


def message_status_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the message status log, with each dump overwriting the rows from the cursor onward."""
    (statuses_df,) = load_all(documents.MESSAGE_STATUSES, spark, data_dir)
    return pick(
        statuses_df, "messageid lifecyclestatus statusmessage createdat extract_date"
    )


def funnel_states_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert funnel states by customer and return one row per transaction. A null id replaces customer 0's rows."""
    (states_df,) = load_all(documents.FUNNEL_STATES, spark, data_dir)
    return pick(
        flatten_repeated(states_df, "txActedUpon", position="tx_pos"),
        "cid extract_date createdat updatedat isinside currenttxnumber tx_pos orderid predictedaov predictedcat",
    )


def merchant_edits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edit requests by merchant and request time, and return one row per requested change."""
    (edits_df,) = load_all(documents.MERCHANT_EDITS, spark, data_dir)
    return pick(
        flatten_repeated(edits_df, "changeRequest", position="change_pos"),
        """merchantid raisedon extract_date raisedby raisedfrom isrequestresolved resolvedon change_pos
           attribute resolution""",
    )


def city_visits_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load city visits and return one row per visit, with its latest check time."""
    (visits_df,) = load_all(documents.CITY_VISITS, spark, data_dir)
    return pick(visits_df, "cid cityid cityname enteredat lastchecked")


def attribution_events_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attribution events by cursor. Each delta overwrites the log from its earliest creation time onward."""
    (events_df,) = load_all(documents.ATTRIBUTIONS, spark, data_dir)
    return pick(
        events_df,
        "createdat extract_date event_name media_source ad_id event_time_epoch install_time_epoch",
    )


def attribution_payload_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid attribution envelope into an event with epoch timestamps and export it as JSON Lines."""
    return pick(
        export_cleaned_rows(
            documents.ATTRIBUTIONS, Inputs(spark, data_dir), create_warehouse(spark)
        ),
        """line_id createdat event_name media_source ad ad_id adset_id event_time_epoch download_time_epoch
           install_time_epoch click_time_epoch""",
    )


def payment_responses_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three gateway tables from the last accepted dump and union them, with separate columns per gateway."""
    flattened_dfs = []
    for mode, gateway_df in zip(
        GATEWAYS.schemas, load_all(documents.PAYMENTS, spark, data_dir), strict=True
    ):
        responses_df = pick(
            gateway_df.withColumnRenamed(GATEWAYS.field, f"m{mode}"),
            f"paymentmode createdat m{mode}",
        )
        flattened_dfs.append(flatten_groups(responses_df, [f"m{mode}"]))
    return union_by_name(*flattened_dfs, fill_missing=True)


def _read_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebalance_scan(Inputs(spark, data_dir).table("document_dumps"))


def bad_record_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dump's invalid record count against its feed's error budget."""
    return check_dump_error_budgets(
        _read_document_lines(spark, data_dir), DOCUMENT_SCHEMAS, DOCUMENT_ERROR_BUDGETS
    )


def quarantine_bad_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid records of all feeds to one quarantine table, with the fields that failed validation."""
    quarantine = create_warehouse(spark).quarantine("documents")
    quarantine.append(
        find_invalid_documents(_read_document_lines(spark, data_dir), DOCUMENT_SCHEMAS)
    )
    return pick(quarantine.read(), "line_id feed extract_date reason bad_fields doc")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the source fields that are dropped because they are missing from their feed's schema."""
    return detect_schema_drift(_read_document_lines(spark, data_dir), DOCUMENT_SCHEMAS)
