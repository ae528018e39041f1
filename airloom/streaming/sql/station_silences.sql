-- Receipts that are followed by more than three hours without another one from the station.
WITH receipts AS (
    SELECT
        stationid, received_at AS silent_from,
        lead(received_at) OVER (PARTITION BY stationid ORDER BY received_at) AS resumed_at,
        max(received_at) OVER () AS feed_end
    FROM observation_feed
)
SELECT
    stationid, silent_from, resumed_at,
    (epoch_us(coalesce(resumed_at, feed_end)) - epoch_us(silent_from)) // 1000000 AS silent_s
FROM receipts
WHERE stationid IS NOT NULL AND coalesce(resumed_at, feed_end) > silent_from + INTERVAL 3 HOURS
