"""Column names and schemas of the fleet's tables."""

CORE_COLUMNS = ("date", "serial_number", "model", "failure", "vault_id")
ERROR_COUNTERS = ("reallocated_sectors", "pending_sectors", "uncorrectable_errors")

# The first five fields of every telemetry file, read as strings so bad values cannot fail a job.
RAW_CORE = ", ".join(f"{name} string" for name in CORE_COLUMNS)

# One disk's report for one day.
DISK_DAY = "date date, serial_number string, model string, failure int, vault_id bigint"

# A report emitted by the ingestion feed. Rows with the same report_id are duplicates.
FEED_REPORT = f"report_id bigint, received_at timestamp_ntz, {DISK_DAY}"

# A feed report with the ID of the micro-batch in which it first arrived.
BATCHED_REPORT = f"{FEED_REPORT}, batch_id bigint"

# One unparsed line of a delivered CSV file.
CSV_LINE = "file_id bigint, line_no bigint, line string"

# A user's dashboard filters. A null list means "All" and a null time bound is open-ended.
DASHBOARD_VIEW = (
    "view_id bigint, dashboard string, vaults array<bigint>, models array<string>, "
    "time_from timestamp_ntz, time_to timestamp_ntz"
)
