"""DuckDB reference SQL for the CSV drop queries.

DuckDB parses the same file texts with its own list functions and casts, as
an independent statement of the parsing rules.
"""

from fathomkit.schema import REQUIRED_COLUMNS, SIGNAL_COLUMNS

NL = "chr(10)"
CR_END = "chr(13) || '$'"

LATEST_DROPS = """
SELECT d.* FROM telemetry_drops d
JOIN (SELECT path, max(modified_utc) AS m FROM telemetry_drops GROUP BY path) x
  ON d.path = x.path AND d.modified_utc = x.m
"""


def _lines(files: str) -> str:
    return f"""
SELECT path, modified_utc, header, header_line, i AS line_number, regexp_replace(lines[i], {CR_END}, '') AS line
FROM (
  SELECT path, modified_utc, lines, header_line, string_split(header_line, ',') AS header,
         unnest(generate_series(1, len(lines))) AS i
  FROM (SELECT path, modified_utc, string_split(content, {NL}) AS lines,
               regexp_replace(split_part(content, {NL}, 1), {CR_END}, '') AS header_line
        FROM ({files})))
"""


def _field(name: str) -> str:
    return (f"CASE WHEN list_position(header, '{name}') > 0 "
            f"THEN nullif(fields[list_position(header, '{name}')], '') END")


PARSED = f"""
SELECT TRY_CAST({_field('timestamp_utc')} AS TIMESTAMPTZ) AS timestamp_utc,
       TRY_CAST({_field('seq')} AS BIGINT) AS seq,
       {_field('run_id')} AS run_id,
       {", ".join(f"TRY_CAST({_field(c)} AS DOUBLE) AS {c}" for c in SIGNAL_COLUMNS)},
       {_field('source')} AS source, path, modified_utc, line_number,
       coalesce({_field('timestamp_utc')}, '') AS timestamp_text
FROM (SELECT *, string_split(line, ',') AS fields FROM ({_lines(LATEST_DROPS)})
      WHERE line_number > 1 AND trim(line) <> '' AND line <> header_line)
"""

INGEST_COLUMNS = ", ".join(["timestamp_utc", "seq", "run_id"] + SIGNAL_COLUMNS + ["source", "path"])
NO_SIGNAL = " AND ".join(f"{c} IS NULL" for c in SIGNAL_COLUMNS)

CSV_DROP_INGEST_SQL = f"SELECT {INGEST_COLUMNS} FROM ({PARSED})"
CSV_DROP_INGEST_SIGNAL_ROWS_SQL = f"SELECT {INGEST_COLUMNS} FROM ({PARSED}) WHERE NOT ({NO_SIGNAL})"

CSV_INGEST_VALIDATION_SQL = f"""
SELECT path, modified_utc, count(*) AS data_rows,
       count(*) FILTER (WHERE timestamp_utc IS NULL) AS null_timestamp_rows,
       count(DISTINCT run_id) AS distinct_run_ids,
       count(*) FILTER (WHERE {NO_SIGNAL}) AS empty_signal_rows
FROM ({PARSED}) GROUP BY path, modified_utc
"""

CSV_BAD_TIMESTAMPS_SQL = f"""
SELECT path, CAST(line_number AS BIGINT) AS line_number, run_id, seq, timestamp_text
FROM ({PARSED}) WHERE timestamp_utc IS NULL
"""

DROP_FILE_VERSIONS_SQL = """
SELECT path, modified_utc, count(*) OVER (PARTITION BY path) AS versions,
       modified_utc = max(modified_utc) OVER (PARTITION BY path) AS current,
       CAST(length(content) AS BIGINT) AS size_chars
FROM telemetry_drops
"""

_CANON = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS) + "]"
_KNOWN = "[" + ", ".join(f"'{c}'" for c in REQUIRED_COLUMNS + ["source"]) + "]"
CSV_SCHEMA_REPORT_SQL = f"""
WITH f AS (
  SELECT path, modified_utc, string_split(content, {NL}) AS lines,
         regexp_replace(split_part(content, {NL}, 1), {CR_END}, '') AS header_line
  FROM telemetry_drops),
h AS (SELECT *, string_split(header_line, ',') AS header FROM f)
SELECT path, modified_utc, header AS header_columns,
       list_filter({_CANON}, lambda c: NOT list_contains(header, c)) AS missing_columns,
       list_filter(header, lambda c: NOT list_contains({_KNOWN}, c)) AS extra_columns,
       CAST(len(list_filter(lines[2:], lambda l: trim(regexp_replace(l, {CR_END}, '')) <> ''
                                          AND regexp_replace(l, {CR_END}, '') <> header_line)) AS BIGINT) AS data_lines
FROM h
"""
