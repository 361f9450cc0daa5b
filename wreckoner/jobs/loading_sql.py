"""DuckDB reference queries for the ingestion jobs."""

from wreckoner.jobs.shared_sql import (
    CODES_CTE,
    CSV_FIELD_PATTERN,
    CSV_LINE_CTES,
    CURRENT_VERSION_CTES,
    REPORT_SELECT_LIST,
    cast_csv_field,
)
from wreckoner.schema import REPORT_COLUMNS

INGEST_ACCIDENT_CSV = f"""
WITH {CSV_LINE_CTES}
SELECT file_name, line_no, {REPORT_SELECT_LIST} FROM checked_lines WHERE reason IS NULL
"""

QUARANTINE_CSV_LINES = f"""
WITH {CSV_LINE_CTES}
SELECT file_name, line_no, reason, len(fields)::INT AS n_fields,
       CASE WHEN reason = 'bad_value' THEN {list(REPORT_COLUMNS)}[bad_no] END AS bad_column,
       CASE WHEN reason = 'bad_value' THEN fields[bad_no] END AS bad_text, raw_line
FROM checked_lines WHERE reason IS NOT NULL
"""

INFER_CSV_SCHEMA = f"""
WITH {CSV_LINE_CTES},
forms AS (
    SELECT column_no,
           CASE WHEN f = '' THEN 'empty'
                WHEN {cast_csv_field("f", "int")} IS NOT NULL THEN 'int'
                WHEN {cast_csv_field("f", "double")} IS NOT NULL THEN 'double'
                WHEN {cast_csv_field("f", "timestamp_ntz")} IS NOT NULL THEN 'timestamp'
                WHEN {cast_csv_field("f", "boolean")} IS NOT NULL THEN 'boolean'
                ELSE 'string' END AS form
    FROM (SELECT unnest(fields) AS f, unnest(range(1, 47)) AS column_no
          FROM data_lines WHERE len(fields) = 46)
),
first_header AS (
    SELECT regexp_extract_all(raw_line || ',', '{CSV_FIELD_PATTERN}', 1) AS written FROM accident_csv
    WHERE starts_with(raw_line, 'ID,Source,') ORDER BY file_name, line_no LIMIT 1
)
SELECT column_no::INT AS column_no, (SELECT written FROM first_header)[column_no] AS column_name,
       CASE string_agg(DISTINCT form, ' ' ORDER BY form) FILTER (form <> 'empty')
            WHEN 'int' THEN 'int' WHEN 'double' THEN 'double' WHEN 'double int' THEN 'double'
            WHEN 'timestamp' THEN 'timestamp' WHEN 'boolean' THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (form = 'empty') AS n_empty, count(*) FILTER (form = 'int') AS n_int,
       count(*) FILTER (form = 'double') AS n_double,
       count(*) FILTER (form = 'timestamp') AS n_timestamp,
       count(*) FILTER (form = 'boolean') AS n_boolean, count(*) FILTER (form = 'string') AS n_text
FROM range(1, 47) numbers(column_no) LEFT JOIN forms USING (column_no)
GROUP BY column_no
"""

MERGE_ACCIDENT_FEED = f"WITH {CURRENT_VERSION_CTES} SELECT * FROM current_versions"

UNKNOWN_FEED_CATEGORIES = f"""
WITH {CODES_CTE}
SELECT DISTINCT message_id, column_name, id, value, if(value IS NULL, 'missing', 'unseen') AS reason
FROM (SELECT message_id, id, unnest(['sunrise_sunset', 'source', 'state']) AS column_name,
             unnest([sunrise_sunset, source, state]) AS value
      FROM accident_feed)
ANTI JOIN codes USING (column_name, value)
"""
