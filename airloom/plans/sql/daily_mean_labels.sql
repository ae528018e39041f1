-- The daily means and their labels, once per station-day.
SELECT DISTINCT ON (stationid, date)
    stationid, date, pm25_daily_mean, no2_daily_mean, pm25_label, no2_label
FROM $featured_table
