-- The archive, and the first logged line of each reading that it lacks.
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
)
SELECT 'telemetry' AS source, reading_id AS source_id, device_id, timestamp,
       if(isfinite(temp_c), temp_c, NULL) AS temp_c
FROM telemetry
UNION ALL
SELECT 'master_log', line_id, device_id, timestamp, if(isfinite(temp_c), temp_c, NULL)
FROM logged ANTI JOIN telemetry USING (device_id, timestamp)
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY line_id) = 1
