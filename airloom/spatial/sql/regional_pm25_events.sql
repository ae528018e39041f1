-- Each polluted station-day belongs to the event of the earliest one that reaches it.
WITH RECURSIVE polluted AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY date, stationid) AS node
    FROM $daily_pm25 SEMI JOIN $located_stations USING (stationid)
    WHERE round(pm25, 9) > 35
), links AS MATERIALIZED (
    SELECT a.node AS node, b.node AS other
    FROM polluted AS a
    JOIN $station_distances ON station_a = a.stationid
    JOIN polluted AS b ON station_b = b.stationid
    WHERE distance_m <= 25000 AND abs(a.date - b.date) <= 1
), reach AS (
    SELECT node AS origin, node FROM links GROUP BY node HAVING min(other) = node
    UNION
    SELECT origin, other FROM reach JOIN links USING (node)
)
SELECT
    stationid, date, pm25 AS pm25_daily_mean,
    min(date) OVER same_event AS event_start,
    arg_min(stationid, node) OVER same_event AS event_stationid,
    max(date) OVER same_event AS event_end,
    count(*) OVER same_event AS event_size
FROM polluted JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY node) USING (node)
WINDOW same_event AS (PARTITION BY origin)
