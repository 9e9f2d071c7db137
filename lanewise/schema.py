"""Column names, table schemas and money-transfer domain constants."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lanewise.errors import InputError

ID_COLUMN = "transaction_id"
LANE_COLUMNS = ("corridor", "payout_method")
UNKNOWN = "unknown"

# The twelve columns that every event log must have.
REQUIRED_COLUMNS = (
    "transaction_id",
    "send_country",
    "receive_country",
    "currency_pair",
    "payout_method",
    "delivery_speed_label",
    "amount_usd",
    "status",
    "initiated_at",
    "authorized_at",
    "in_transit_at",
    "completed_at",
)
LABEL_COLUMNS = (
    "send_country",
    "receive_country",
    "currency_pair",
    "payout_method",
    "delivery_speed_label",
    "status",
)

# Lifecycle stages of a successful transfer and their timestamp columns.
STAGES = ("initiated", "authorized", "in_transit", "completed")
STAGE_TIME_COLUMNS = tuple(f"{stage}_at" for stage in STAGES)

# Known statuses in ascending order of precedence; unknown statuses rank lowest.
STATUS_ORDER = ("initiated", "authorized", "in_transit", "failed", "completed")
FINAL_STATUSES = ("failed", "completed")

# Minimum and maximum valid amount in US dollars.
VALID_AMOUNT_RANGE = (0.01, 1_000_000)

FACT_TYPES = {
    **dict.fromkeys(REQUIRED_COLUMNS, "string"),
    "amount_usd": "double",
    **dict.fromkeys(STAGE_TIME_COLUMNS, "timestamp_ntz"),
    "sender_id": "bigint",
    "memo": "string",
    "amount_is_valid": "boolean",
    "timestamps_consistent": "boolean",
    "corridor": "string",
    "is_completed": "boolean",
    "is_failed": "boolean",
    "is_dropped_off": "boolean",
    "time_to_completion_hours": "double",
    "lifecycle_stage": "string",
    "initiated_date": "date",
}
LOG_TYPES = {
    "event_seq": "bigint",
    "received_at": "timestamp_ntz",
    **dict.fromkeys(REQUIRED_COLUMNS, "string"),
    "sender_id": "bigint",
    "memo": "string",
}

# A row's position in the source files; readers add it when the log has no reliable ordering column.
FILE_POSITION = "_file_position"


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Fail fast with :class:`InputError` if ``df`` is missing any of ``columns``."""
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise InputError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
