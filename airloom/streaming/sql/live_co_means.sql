-- The trailing mean of finite CO over the latest timely messages.
WITH timely AS MATERIALIZED $timely_messages,
means AS (
    SELECT stationid, obsdate, co, avg(co) FILTER (isfinite(co)) OVER (
        PARTITION BY stationid ORDER BY obsdate RANGE to_hours(8) PRECEDING
    ) AS co_roll8h
    FROM (WITH observation_feed AS (FROM timely) FROM $latest_messages)
)
SELECT
    * EXCLUDE (c),
    $levels[1 + (c > 20)::INT + (c > 40)::INT + (c > 60)::INT + (c > 80)::INT] AS co_label
FROM (SELECT *, round(co_roll8h, 9) AS c FROM means)
