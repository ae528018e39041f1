-- The message that counts for each station and time, and how many messages there were.
SELECT
    stationid, obsdate, message_id, received_at,
    count(DISTINCT message_id) OVER (PARTITION BY stationid, obsdate) AS versions,
    * EXCLUDE (stationid, obsdate, message_id, received_at)
FROM observation_feed
WHERE stationid IS NOT NULL AND obsdate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY stationid, obsdate ORDER BY received_at DESC, message_id DESC
)
