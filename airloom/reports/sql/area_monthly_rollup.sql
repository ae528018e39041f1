-- Daily PM2.5 means by month at three levels of area.
SELECT
    ['city', 'prefecture', 'network'][1 + grouping(city_en) + grouping(prefecture_en)]
        AS area_level,
    prefecture_en, city_en, date_trunc('month', date)::DATE AS month_start,
    count(DISTINCT stationid) AS station_count, count(*) AS station_days, avg(pm25) AS pm25_mean,
    count(*) FILTER (round(pm25, 9) > 35) AS days_over
FROM $daily_pm25 LEFT JOIN $unique_stations USING (stationid)
GROUP BY month_start, ROLLUP (prefecture_en, city_en)
