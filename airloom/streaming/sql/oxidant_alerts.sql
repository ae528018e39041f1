-- The timely exceedances of a station, split wherever more than two hours lie between them.
WITH exceeding AS (
    SELECT *, obsdate > lag(obsdate) OVER (PARTITION BY stationid ORDER BY obsdate)
        + INTERVAL 2 HOURS AS opens
    FROM $timely_messages
    WHERE isfinite(ox) AND ox > 0.06
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY stationid ORDER BY obsdate) AS alert_no
    FROM exceeding
)
SELECT
    stationid, min(obsdate) AS first_obsdate, max(obsdate) AS last_obsdate, count(*) AS messages,
    max(ox) AS peak_ox, min(received_at) AS raised_at
FROM numbered
GROUP BY stationid, alert_no
