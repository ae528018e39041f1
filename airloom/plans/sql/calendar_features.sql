-- The calendar columns of the featured table.
SELECT
    stationid, obsdate, date, year, hour, month_name, weekday_name, dow, is_weekend, is_holiday,
    time_of_day, is_peak_hour, tid, sid, dayType, workType, tHT
FROM $featured_table
