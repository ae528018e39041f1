-- The facts that the featured rows state about stations, hours and station-hours.
WITH texts AS MATERIALIZED (
    SELECT COLUMNS(*)::VARCHAR FROM $featured_table
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL
), subjects AS (
    SELECT sid AS subject, prefecture_en, city_en, street_en, pincode FROM texts
    UNION ALL BY NAME
    SELECT tid AS subject, hour, year, month_name, weekday_name, time_of_day, dayType, workType, tHT
    FROM texts
    UNION ALL BY NAME
    SELECT sid || '_' || tid AS subject, sid, tid, wd_dir, COLUMNS('_label') FROM texts
)
SELECT subject, predicate, object, count(*) AS readings
FROM (UNPIVOT subjects ON COLUMNS(* EXCLUDE subject) INTO NAME predicate VALUE object)
GROUP BY ALL
