-- The valid staging lines, typed.
WITH checked AS (
    SELECT *,
           len(f) = 10 AND f[1] <> ''
           AND regexp_full_match(
               concat(f[2], ',', f[3], ',', f[7], ',', f[8], ','), '((NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,){4}')
           AND (f[9] = '' OR (regexp_full_match(f[9], '[+-]?\d+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL)) AS is_valid
    FROM (SELECT *, string_split(line, ',') AS f FROM staging_lines)
)
SELECT line_id, f[1] AS device_id,
       TRY_CAST(nullif(f[2], 'NaN') AS DOUBLE) AS temp_c, TRY_CAST(nullif(f[3], 'NaN') AS DOUBLE) AS humidity,
       nullif(f[4], '') AS ml_shock_prediction, nullif(f[5], '') AS ml_road_surface,
       nullif(f[6], '') AS ml_spoilage_risk,
       TRY_CAST(nullif(f[7], 'NaN') AS DOUBLE) AS latitude, TRY_CAST(nullif(f[8], 'NaN') AS DOUBLE) AS longitude,
       TRY_CAST(f[9] AS BIGINT) AS timestamp, nullif(f[10], '') AS ingested_at
FROM checked
WHERE is_valid
