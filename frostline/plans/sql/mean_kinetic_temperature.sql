-- Each truck's mean kinetic temperature over its observed time, with and without probe faults.
WITH points AS (
    SELECT device_id, timestamp, arg_max(temp_c, reading_id) AS temp_c FROM telemetry
    WHERE device_id IS NOT NULL AND isfinite(temp_c) AND timestamp BETWEEN 1 AND 4102444800
    GROUP BY device_id, timestamp
),
steps AS (
    SELECT *, lead(timestamp) OVER track - timestamp AS step, exp(-1e4 / greatest(temp_c + 273.15e0, 1)) AS rate,
           temp_c IN (85, -127) OR coalesce(
               timestamp - lag(timestamp) OVER track <= 60 AND step <= 60
               AND lag(temp_c) OVER track <= 8 AND lead(temp_c) OVER track <= 8
               AND temp_c - lag(temp_c) OVER track > 10 AND temp_c - lead(temp_c) OVER track > 10, false) AS faulty
    FROM points
    WINDOW track AS (PARTITION BY device_id ORDER BY timestamp)
)
SELECT device_id, sum(step)::BIGINT AS observed_seconds, weighted_avg(temp_c, step) AS mean_temp,
       1e4 / -ln(weighted_avg(rate, step)) - 273.15e0 AS kinetic_temp, max(temp_c) AS max_temp,
       sum(if(faulty, step, 0))::BIGINT AS faulty_seconds,
       1e4 / -ln(weighted_avg(rate, if(faulty, NULL, step))) - 273.15e0 AS cleaned_kinetic_temp,
       bool_or(NOT faulty AND temp_c > 8) AND cleaned_kinetic_temp > 8 AS above_limit
FROM steps
WHERE step BETWEEN 1 AND 60 AND temp_c > -273.15e0
GROUP BY device_id
