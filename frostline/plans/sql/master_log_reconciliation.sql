-- Where archive and master log differ, per truck.
WITH records AS (
    SELECT line_id,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",\r\n]*),', 1)] AS f
    FROM master_log_lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),){11}')
),
logged AS (
    SELECT line_id, f[1] AS device_id, TRY_CAST(f[2] AS DOUBLE) AS temp_c, TRY_CAST(f[9] AS BIGINT) AS timestamp, f
    FROM records
    WHERE f[1] <> '' AND regexp_full_match(f[9], '[+-]?\d+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL
      AND regexp_full_match(
          concat(f[2], ',', f[3], ',', f[7], ',', f[8], ','), '(([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,){4}')
),
table_keys AS (
    SELECT device_id, timestamp, count(*) AS table_rows, max(temp_c) FILTER (isfinite(temp_c)) AS table_temp
    FROM telemetry
    WHERE device_id IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY device_id, timestamp
),
log_keys AS (
    SELECT device_id, timestamp, count(*) AS log_rows, max(temp_c) FILTER (isfinite(temp_c)) AS log_temp
    FROM logged
    GROUP BY device_id, timestamp
)
SELECT device_id,
       count(*) FILTER (log_rows IS NULL) AS only_in_table,
       count(*) FILTER (table_rows IS NULL) AS only_in_log,
       count(table_rows + log_rows) AS in_both,
       count(*) FILTER (table_rows <> log_rows) AS count_mismatches,
       count(table_rows + log_rows) FILTER (table_temp IS DISTINCT FROM log_temp) AS temp_mismatches
FROM table_keys FULL JOIN log_keys USING (device_id, timestamp)
GROUP BY device_id
