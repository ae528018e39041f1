-- Each message once, if it has a key and was received within 24 hours of its reading.
SELECT DISTINCT * FROM observation_feed
WHERE stationid IS NOT NULL AND received_at <= obsdate + INTERVAL 24 HOURS
