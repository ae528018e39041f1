-- The archive with the latest messages in place of the rows they correct.
WITH winners AS $latest_messages
SELECT *, 'archive' AS source FROM observations ANTI JOIN winners USING (stationid, obsdate)
UNION ALL
SELECT * EXCLUDE (message_id, received_at, versions), 'feed' FROM winners
