-- Hourly PM2.5 means, and the straight line through gaps of up to three hours.
WITH measured AS (
    SELECT
        stationid, hour_start, avg(pm25) AS mean,
        lead(avg(pm25)) OVER in_order AS next_mean,
        date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS steps
    FROM $keyed_readings
    WHERE isfinite(pm25)
    GROUP BY stationid, hour_start
    WINDOW in_order AS (PARTITION BY stationid ORDER BY hour_start)
), grid AS (
    SELECT stationid, hour_start, mean, false AS filled FROM measured
    UNION ALL
    SELECT stationid, hour_start + to_hours(step), mean + (next_mean - mean) * step / steps, true
    FROM measured JOIN range(1, 4) AS missing(step) ON step < steps
    WHERE steps <= 4
)
SELECT stationid, hour_start, if(abs(mean) <= 1e-9, 0, mean) AS pm25, filled FROM grid
