-- The valid lines of the master log, typed.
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
SELECT line_id, device_id, temp_c, TRY_CAST(f[3] AS DOUBLE) AS humidity,
       nullif(f[4], '') AS ml_shock_prediction, nullif(f[5], '') AS ml_road_surface,
       nullif(f[6], '') AS ml_spoilage_risk,
       TRY_CAST(f[7] AS DOUBLE) AS latitude, TRY_CAST(f[8] AS DOUBLE) AS longitude, timestamp,
       nullif(f[10], '') AS ingested_at, nullif(f[11], '') AS processed_at
FROM logged
