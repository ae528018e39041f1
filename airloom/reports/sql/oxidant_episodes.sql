-- Consecutive hours whose greatest oxidant is above the guideline.
WITH hours AS (
    SELECT
        stationid, hour_start, max(ox) AS ox,
        hour_start - to_hours(row_number() OVER (PARTITION BY stationid ORDER BY hour_start)) AS run
    FROM $keyed_readings AS reading
    WHERE isfinite(reading.ox) AND reading.ox > 0.06
    GROUP BY stationid, hour_start
), episodes AS (
    SELECT
        stationid, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
        max(ox) AS peak_ox, first(hour_start ORDER BY ox DESC, hour_start) AS peak_hour
    FROM hours GROUP BY stationid, run
)
SELECT *, $levels[least(ceil(peak_ox / 0.06), 5)::INTEGER] AS peak_label FROM episodes
