"""Tables in a data directory, each stored as ``<name>.parquet`` (a file or a directory of files)."""

from pyspark.sql import DataFrame, SparkSession

from lanewise.schema import FACT_TYPES, LOG_TYPES, REQUIRED_COLUMNS

EVENTS = "raw_events"
UPDATES = "status_updates"
UPLOADS = "event_files"
FACTS = "processed_transactions"
LEGACY_FACTS = "legacy_transactions"
CATALOG = "lane_catalog"
SELECTIONS = "dashboard_filters"

TABLE_TYPES = {
    EVENTS: LOG_TYPES,
    UPDATES: LOG_TYPES,
    UPLOADS: {"file_id": "bigint", "file_name": "string", "content": "string"},
    FACTS: FACT_TYPES,
    LEGACY_FACTS: dict.fromkeys(
        (
            *REQUIRED_COLUMNS,
            "corridor",
            "is_completed",
            "is_failed",
            "is_dropped_off",
            "initiated_date",
        ),
        "string",
    ),
    CATALOG: {
        "lane_id": "bigint",
        "corridor": "string",
        "payout_method": "string",
        "currency_pair": "string",
        "delivery_speed_label": "string",
        "promised_hours": "double",
    },
    SELECTIONS: {
        "filter_id": "bigint",
        "corridors": "array<string>",
        "payout_methods": "array<string>",
        "statuses": "array<string>",
        "start_date": "date",
        "end_date": "date",
        "min_amount": "double",
        "max_amount": "double",
    },
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_schema(name: str) -> str:
    """Return the table's declared schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in TABLE_TYPES[name].items())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table lazily with its declared schema, without triggering a Spark job."""
    return spark.read.schema(table_schema(name)).parquet(table_path(data_dir, name))
