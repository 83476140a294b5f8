-- Each frozen-goods van against the limit of -15 °C.
WITH readings AS (
    SELECT TRY_CAST(f[1] AS BIGINT) AS timestamp, f[2] AS device_id,
           if(regexp_full_match(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), TRY_CAST(f[3] AS DOUBLE), NULL)
               AS temp_c
    FROM (SELECT string_split(line, ',') AS f FROM staging_lines)
    WHERE len(f) = 11 AND regexp_full_match(f[1], '[+-]?\d+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND f[2] <> ''
)
SELECT device_id, count(*) AS reading_count, max(temp_c) AS max_temp, count(*) FILTER (temp_c > -15) AS thawed_readings,
       min(timestamp) FILTER (temp_c > -15) AS first_thaw_ts, if(thawed_readings > 0, 'SPOILED', 'SAFE') AS status
FROM readings
GROUP BY device_id
