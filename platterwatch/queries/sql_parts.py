"""DuckDB SQL fragments shared by the reference queries.

This SQL runs only in tests, where it computes expected results independently, so it shares no code
with the operators. A ``source`` is a table name or a parenthesized subquery.
"""


def parse_date(column: str = "date") -> str:
    """Build SQL that parses a leading ISO date, or yields null if invalid."""
    return f"""CASE WHEN regexp_matches({column}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column} NOT LIKE '0000%' THEN try_cast(left({column}, 10) AS DATE) END"""


def parse_integer(column: str, data_type: str) -> str:
    """Build SQL that parses an integer with optional sign and space padding, or yields null."""
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *')
        THEN try_cast({column} AS {data_type}) END"""


def parse_vault_id(column: str = "vault_id") -> str:
    """Build SQL that parses a digits-only vault ID, or yields null if invalid."""
    return f"CASE WHEN regexp_full_match({column}, '[0-9]+') THEN try_cast({column} AS BIGINT) END"


def parse_reading(column: str) -> str:
    """Build SQL that parses a sensor reading of one to nine digits, or yields null if invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}')
        THEN try_cast({column} AS BIGINT) END"""


def _clean_rows_sql(source: str, condition: str, extra_columns: str = "") -> str:
    return f"""(
        SELECT {extra_columns} {parse_date()} AS date, serial_number, model,
               {parse_integer("failure", "INTEGER")} AS failure,
               {parse_integer("vault_id", "BIGINT")} AS vault_id
        FROM {source} AS raw WHERE {condition})"""


_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_HAS_VAULT = f"{parse_vault_id('raw.vault_id')} IS NOT NULL"

# Archived CSV lines with their parsed fields, which are null if the quoting is malformed.
CSV_RECORDS = f"""(
    SELECT *, fields[1] AS date, fields[2] AS serial_number, fields[3] AS model,
           fields[4] AS failure, fields[5] AS vault_id
    FROM (SELECT *, CASE WHEN regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN
              [nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
               FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields
          FROM csv_lines))"""

# Typed reports from raw telemetry under each cleaning policy, and from the archived CSV lines.
PERMISSIVE = _clean_rows_sql("raw_telemetry", "true")
STRICT = _clean_rows_sql("raw_telemetry", _HAS_VAULT)
INGESTED = _clean_rows_sql(CSV_RECORDS, _HAS_VAULT, "file_id,")

# Raw telemetry with the sensor columns cast to numeric types.
READINGS = f"""(
    SELECT {parse_date()} AS date, serial_number, model, {parse_vault_id()} AS vault_id,
           coalesce(trim(failure, ' ') = '1', false) AS failed,
           {parse_reading("failure")} AS failure,
           {parse_reading("power_on_hours")} AS power_on_hours,
           {parse_reading("temperature_c")} AS temperature_c,
           {parse_reading("reallocated_sectors")} AS reallocated_sectors,
           {parse_reading("pending_sectors")} AS pending_sectors,
           {parse_reading("uncorrectable_errors")} AS uncorrectable_errors
    FROM raw_telemetry)"""

# Stored rows with a non-null (date, serial_number) key, and the deduplicated feed.
KEYED_DISK_DAYS = (
    "(SELECT * FROM disk_days WHERE date IS NOT NULL AND serial_number IS NOT NULL)"
)
DISTINCT_REPORTS = "(SELECT DISTINCT * FROM disk_feed)"

# The feed's latest report per disk and day.
LATEST_REPORTS = """(
    SELECT * FROM disk_feed WHERE date IS NOT NULL AND serial_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY date, serial_number ORDER BY received_at DESC, report_id DESC) = 1)"""

# Stored rows after upserting the latest feed reports.
MERGED_DISK_DAYS = f"""(
    SELECT date, serial_number, model, failure, vault_id, report_id FROM {LATEST_REPORTS}
    UNION ALL
    SELECT date, serial_number, model, failure, vault_id, NULL
    FROM disk_days ANTI JOIN disk_feed USING (date, serial_number))"""


def ranking_order(tiebreaker: str) -> str:
    """Build the ORDER BY clause for rankings: failure count descending, then ``tiebreaker``."""
    return f"ORDER BY failures_count DESC NULLS LAST, {tiebreaker} NULLS FIRST"


def bursts(source: str) -> str:
    """Build a query for the vault-days with 2, 3 or 4 failures."""
    return f"""
        SELECT date, vault_id, sum(failure)::BIGINT AS count FROM {source}
        GROUP BY ALL HAVING sum(failure) IN (2, 3, 4)"""


def top_models(source: str) -> str:
    """Build a query for the ten models with the most failures."""
    return f"""
        SELECT model, sum(failure)::BIGINT AS failures_count FROM {source}
        GROUP BY ALL {ranking_order("model")} LIMIT 10"""


def vault_failures(source: str, having: str = "true") -> str:
    """Build a query for each vault's failure count and array of failed models."""
    return f"""
        SELECT vault_id, sum(failure)::BIGINT AS failures_count,
               coalesce(list(DISTINCT model ORDER BY model) FILTER (
                   failure > 0 AND vault_id IS NOT NULL AND model IS NOT NULL
               ), []) AS list_of_models
        FROM {source} GROUP BY vault_id HAVING {having}"""


def top_vault_arrays(source: str, having: str = "true") -> str:
    """Build a query for the top ten rows of :func:`vault_failures` by failure count."""
    return f"{vault_failures(source, having)} {ranking_order('vault_id')} LIMIT 10"


def top_vaults(source: str) -> str:
    """Build a query for the top ten vaults by failure count, with comma-separated models."""
    return f"""
        SELECT vault_id, failures_count,
               coalesce(array_to_string(list_of_models, ','), '') AS list_of_models
        FROM ({top_vault_arrays(source)}) {ranking_order("vault_id")}"""


def stacked_results(source: str) -> str:
    """Build a query that unions the three published results, numbering the rows within each."""
    return f"""
        SELECT 'query_1' AS result,
               row_number() OVER (
                   ORDER BY count DESC, date NULLS FIRST, vault_id NULLS FIRST) AS position,
               date, vault_id, NULL AS model, count AS failures, NULL AS list_of_models
        FROM ({bursts(source)})
        UNION ALL
        SELECT 'query_2_1', row_number() OVER ({ranking_order("model")}),
               NULL, NULL, model, failures_count, NULL
        FROM ({top_models(source)})
        UNION ALL
        SELECT 'query_2_2', row_number() OVER ({ranking_order("vault_id")}),
               NULL, vault_id, NULL, failures_count, list_of_models
        FROM ({top_vaults(source)})"""


def disk_inventory(source: str) -> str:
    """Build a query for each disk's most frequent model, service period and first failure date."""
    return f"""
        SELECT serial_number,
               first(model ORDER BY seen DESC, model) FILTER (model IS NOT NULL) AS model,
               count(DISTINCT model) AS n_models, min(date) AS first_date, max(date) AS last_date,
               count(DISTINCT date) AS days_reported, min(date) FILTER (failure > 0) AS failure_date
        FROM (SELECT *, count(*) OVER (PARTITION BY serial_number, model) AS seen FROM {source})
        GROUP BY serial_number"""
