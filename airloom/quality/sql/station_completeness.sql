-- Distinct hours per station and month, from each station's first month to its last.
WITH readings AS (SELECT *, date_trunc('month', obsdate)::DATE AS month_start FROM $keyed_readings),
months AS (
    SELECT stationid, unnest(
        generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
    )::DATE AS month_start
    FROM readings GROUP BY stationid
)
SELECT
    stationid, month_start,
    24 * day(last_day(month_start)) AS hours_expected,
    count(DISTINCT hour_start) AS hours_reported,
    count(DISTINCT hour_start) FILTER (isfinite(so2)) AS so2_hours,
    count(DISTINCT hour_start) FILTER (isfinite(no2)) AS no2_hours,
    count(DISTINCT hour_start) FILTER (isfinite(co)) AS co_hours,
    count(DISTINCT hour_start) FILTER (isfinite(ox)) AS ox_hours,
    count(DISTINCT hour_start) FILTER (isfinite(spm)) AS spm_hours,
    count(DISTINCT hour_start) FILTER (isfinite(pm25)) AS pm25_hours,
    hours_reported / hours_expected AS coverage
FROM months LEFT JOIN readings USING (stationid, month_start)
GROUP BY stationid, month_start
