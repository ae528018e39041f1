-- Every reading with its station, calendar fields and three means.
SELECT
    *,
    obsdate::DATE AS date,
    year(obsdate)::INTEGER AS year,
    hour(obsdate)::INTEGER AS hour,
    monthname(obsdate) AS month_name,
    dayname(obsdate) AS weekday_name,
    dayofweek(obsdate)::INTEGER AS dow,
    (isodow(obsdate) >= 6) IS TRUE AS is_weekend,
    (obsdate::DATE IN (SELECT holidays.date FROM holidays)) IS TRUE AS is_holiday,
    CASE
        WHEN hour < 5 THEN 'late_night'
        WHEN hour < 9 THEN 'morning'
        WHEN hour < 12 THEN 'late_morning'
        WHEN hour < 17 THEN 'afternoon'
        WHEN hour < 21 THEN 'evening'
        ELSE 'night'
    END AS time_of_day,
    (hour IN (7, 8, 9, 17, 18, 19)) IS TRUE AS is_peak_hour,
    avg(co) OVER (PARTITION BY stationid ORDER BY obsdate RANGE to_hours(8) PRECEDING) AS co_roll8h,
    avg(pm25) OVER station_day AS pm25_daily_mean,
    avg(no2) OVER station_day AS no2_daily_mean
FROM $attach_stations
WINDOW station_day AS (PARTITION BY stationid, obsdate::DATE)
