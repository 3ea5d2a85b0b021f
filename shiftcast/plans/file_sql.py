"""Reference SQL (DuckDB dialect) for the jobs that load delivered CSV files."""

PLAIN_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def rows_sql(accepted: str) -> str:
    """Lines below the header of the accepted files, with the header's cells and their own."""
    def cells(line: str) -> str:
        return (f"list_transform(regexp_extract_all(',' || {line}, ',(\"[^\"]*\"|[^,]*)', 1), "
                "lambda c: trim(c, '\"'))")
    return f"""
    SELECT * EXCLUDE (lines, i), i AS line, {cells('lines[1]')} AS header, {cells('lines[i]')} AS cells FROM (
      SELECT *, unnest(range(2, len(lines) + 1)) AS i FROM (
        SELECT file_id, site, file_date, received_at,
               list_filter(string_split_regex(content, '\\r\\n|\\r|\\n'), lambda l: trim(l) <> '') AS lines
        FROM delivered_files WHERE {accepted}))
    """


def number_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}), {PLAIN_DECIMAL}) THEN CAST(trim({text}) AS DOUBLE) END"


def half_even_sql(number: str) -> str:
    """Two decimals, half to even, of the number as written: in decimals, as a double is not exact."""
    cents = f"(CAST({number} AS DECIMAL(30, 9)) * 100)"
    tie = f"abs({cents} - trunc({cents})) = 0.5 AND CAST(trunc({cents}) AS BIGINT) % 2 = 0"
    return f"CAST(CASE WHEN {tie} THEN trunc({cents}) ELSE round({cents}) END AS DOUBLE) / 100"


INGEST_READING_FILES_SQL = f"""
WITH r AS ({rows_sql("site IS NOT NULL AND file_name LIKE '%\\_readings\\_%.csv' ESCAPE '\\' AND starts_with(content, 'Time')")}),
v AS (SELECT site, TRY_CAST(trim(cells[1]) AS TIMESTAMP) AS ts, {number_sql('cells[2]')} AS workable, file_id, received_at, line FROM r)
SELECT site, ts, workable, file_id FROM v WHERE ts IS NOT NULL AND workable IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site, ts ORDER BY received_at DESC, file_id DESC, line DESC) = 1
"""

INGEST_LEDGER_FILES_SQL = f"""
WITH r AS ({rows_sql("site IS NOT NULL AND file_name LIKE '%\\_ledger\\_%.csv' ESCAPE '\\' AND starts_with(content, 'Hour')")}),
n AS (SELECT * FROM r QUALIFY rank() OVER (PARTITION BY site, file_date ORDER BY received_at DESC, file_id DESC) = 1),
c AS (SELECT site, file_date AS ledger_date, line, i, TRY_CAST(split_part(cells[1], ':', 1) AS INTEGER) AS hour,
             header[i] AS metric, cells[i] AS cell FROM (SELECT *, unnest(range(2, len(header) + 1)) AS i FROM n))
SELECT site, ledger_date, hour, metric, coalesce({half_even_sql(number_sql('cell'))}, 0.0) AS value
FROM c WHERE hour BETWEEN 0 AND 23
QUALIFY row_number() OVER (PARTITION BY site, ledger_date, hour, metric ORDER BY line DESC, i) = 1
"""

INGEST_PLAN_FILES_SQL = f"""
WITH r AS ({rows_sql("file_name LIKE '%\\_plan\\_%.csv' ESCAPE '\\'")}),
v AS (SELECT cells[list_position(header, 'Site')] AS site, TRY_CAST(cells[list_position(header, 'Date')] AS DATE) AS plan_date,
             cells[list_position(header, 'Shift')] AS shift, {number_sql("cells[list_position(header, 'Value')]")} AS volume,
             file_id, received_at, line
      FROM r WHERE list_has_all(header, ['Site', 'Shift', 'Value', 'Date'])),
k AS (SELECT * FROM v WHERE shift IN ('DAY_SHIFT', 'NIGHT_SHIFT') AND plan_date IS NOT NULL
      QUALIFY rank() OVER (PARTITION BY site ORDER BY received_at DESC, file_id DESC) = 1)
SELECT site, plan_date, shift, volume, file_id FROM k
QUALIFY row_number() OVER (PARTITION BY site, plan_date, shift ORDER BY line) = 1
"""
