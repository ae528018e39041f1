-- Counts, delays and the newest PM2.5 of each station's messages.
WITH delayed AS (
    SELECT DISTINCT *, floor((epoch_us(received_at) - epoch_us(obsdate)) / 1e6)::BIGINT AS delay
    FROM observation_feed
    WHERE stationid IS NOT NULL AND obsdate IS NOT NULL
)
SELECT
    stationid, count(*) AS messages, count(*) FILTER (delay > 86400) AS late_messages,
    max(delay) AS max_delay_s, max(obsdate) AS last_obsdate, max(received_at) AS last_received_at,
    arg_max(pm25, (obsdate, received_at, message_id)) FILTER (isfinite(pm25)) AS pm25,
    max(obsdate) FILTER (isfinite(delayed.pm25)) AS pm25_obsdate
FROM delayed
GROUP BY stationid
