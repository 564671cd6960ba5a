"""Schemas and default names shared by all jobs."""

# Trip file columns and trip message fields, in their published order.
TRIP_FIELDS = (
    "trip_id",
    "start_time",
    "end_time",
    "bikeid",
    "tripduration",
    "from_station_id",
    "from_station_name",
    "to_station_id",
    "to_station_name",
    "usertype",
    "gender",
    "birthyear",
)

# The source topic for the metrics, and the mirror topic that the loader also writes to.
TRIP_TOPIC = "Topic1"
MIRROR_TOPIC = "Topic2"

# Sort keys that order raw rows and messages from earliest to latest.
LOAD_ORDER = ("loaded_at", "load_id", "row_no")
LOG_ORDER = ("appended_at", "partition_no", "log_offset")

TRIP_COLUMNS = ", ".join(f"{field} STRING" for field in TRIP_FIELDS)

RAW_TRIPS_SCHEMA = (
    f"{TRIP_COLUMNS}, load_id BIGINT, row_no BIGINT, loaded_at TIMESTAMP_NTZ"
)

MESSAGE_LOG_SCHEMA = (
    "topic STRING, partition_no BIGINT, log_offset BIGINT, appended_at TIMESTAMP_NTZ, "
    "msg_key STRING, msg_value STRING"
)

FILE_LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

CUSTOMERS_SCHEMA = (
    "customer_id BIGINT, first_name STRING, last_name STRING, email STRING"
)

CUSTOMER_EDITS_SCHEMA = (
    f"edit_id BIGINT, edited_at TIMESTAMP_NTZ, edit_type STRING, {CUSTOMERS_SCHEMA}"
)
