-- The fleet's temperature trend.
WITH points AS (
    SELECT temp_c, timestamp, timestamp - max(timestamp) OVER () AS age FROM telemetry
    WHERE isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
),
fitted AS (
    SELECT count(*) AS reading_count, avg(temp_c) AS avg_temp, max(timestamp) AS last_ts,
           if(min(age) < 0, 3600 * regr_slope(temp_c, age), NULL) AS slope_per_hour,
           if(min(age) < 0, regr_intercept(temp_c, age), avg(temp_c)) AS fit_now
    FROM points
)
SELECT *, fit_now + 12 * coalesce(slope_per_hour, 0) AS fit_12h, fit_12h > 8 AS breach_expected
FROM fitted
