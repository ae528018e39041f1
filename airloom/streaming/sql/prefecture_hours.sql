-- The timely messages by prefecture and hour.
SELECT
    prefecture_en, date_trunc('hour', obsdate) AS hour_start,
    count(*) AS messages, count(DISTINCT stationid) AS station_count,
    avg(pm25) FILTER (isfinite(pm25)) AS pm25_mean,
    max(ox) FILTER (isfinite(ox)) AS ox_max,
    count(DISTINCT stationid) FILTER (isfinite(ox) AND ox > 0.06) AS stations_over
FROM $timely_messages LEFT JOIN $unique_stations USING (stationid)
GROUP BY ALL
