"""Declared schemas of the input tables. Nothing is inferred from the files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

EVENT_COLUMNS = {
    "event_date": "string",
    "event_name": "string",
    "webview_event_name": "string",
    "app_instance_id": "string",
    "user_id": "string",
    "max_session_id": "string",
    "platform": "string",
    "max_event_timestamp_micros": "bigint",
    "min_event_timestamp_micros": "bigint",
    "max_event_time_est": "timestamp_ntz",
    "max_event_time_pst": "timestamp_ntz",
    "max_session_start_time": "timestamp_ntz",
    "max_session_end_time": "timestamp_ntz",
    "app_open_user_engagement": "string",
    "cid": "string",
    "utm_medium": "string",
    "utm_source": "string",
    "utm_campaign": "string",
    "store_id": "string",
    "currentmode": "string",
    "acct_type": "string",
    "max_event_params": "string",
    "transaction_id": "string",
    "value": "string",
    "line_items": "string",
    "item_id": "string",
    "line_item_id": "string",
    "sku": "string",
    "product_family": "string",
    "url": "string",
}

DELIVERY_COLUMNS = {"delivery_id": "bigint", "delivered_at": "timestamp_ntz"}

INPUT_TABLES = {
    "app_events": EVENT_COLUMNS,
    "late_app_events": DELIVERY_COLUMNS | EVENT_COLUMNS,
    "landed_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "dashboard_visits": {
        "visit_id": "bigint",
        "visit_date": "date",
        "session_id": "string",
        "platform": "string",
        "order_total": "decimal(14,2)",
    },
    "extract_params": {
        "run_id": "bigint",
        "extract_startdate": "date",
        "extract_enddate": "date",
    },
    "channel_rule_drafts": {
        "rule_id": "bigint",
        "priority": "int",
        "match_kind": "string",
        "token": "string",
        "unless_token": "string",
        "channel": "string",
    },
    "item_labels": {"item": "string", "division": "string", "held_out": "boolean"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from stored data or has a different type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def dataframe_ddl(df: DataFrame) -> str:
    return to_ddl(dict(df.dtypes))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.createDataFrame([], schema).where("false")


def check_columns(
    schema: StructType, expected_types: Mapping[str, str], source: str
) -> None:
    """Raise `SchemaMismatch` listing every expected column that is missing or mistyped."""
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    # A session setting decides whether Spark infers timestamp or timestamp_ntz; both read the same.
    dtypes |= {
        name: "timestamp_ntz" for name, dtype in dtypes.items() if dtype == "timestamp"
    }
    errors = [
        (
            f"{name} is {dtypes[name]}, expected {dtype}"
            if name in dtypes
            else f"{name} is missing"
        )
        for name, dtype in expected_types.items()
        if dtypes.get(name) != dtype
    ]
    if errors:
        raise SchemaMismatch(
            f"{source} does not fit the declared schema: {'; '.join(errors)}"
        )
