-- The invalid staging lines.
WITH checked AS (
    SELECT *,
           len(f) = 10 AND f[1] <> ''
           AND regexp_full_match(
               concat(f[2], ',', f[3], ',', f[7], ',', f[8], ','), '((NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)?,){4}')
           AND (f[9] = '' OR (regexp_full_match(f[9], '[+-]?\d+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL)) AS is_valid
    FROM (SELECT *, string_split(line, ',') AS f FROM staging_lines)
)
SELECT line_id, file_id,
       CASE WHEN line = '' THEN 'blank'
            WHEN f[1] IN ('device_id', 'timestamp') THEN 'header'
            WHEN len(f) < 10 THEN 'too_few_fields'
            WHEN len(f) > 10 THEN 'too_many_fields'
            WHEN f[1] = '' THEN 'missing_device'
            ELSE 'bad_number' END AS reason,
       len(f)::INT AS field_count, line
FROM checked
WHERE NOT is_valid
