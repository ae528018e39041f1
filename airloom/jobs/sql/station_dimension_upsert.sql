-- The unique enriched stations, and the unique old ones that they do not replace.
WITH earlier AS $unique_stations,
later AS (WITH stations AS $enriched_stations FROM $unique_stations)
SELECT *, if(stationid IN (SELECT stationid FROM earlier), 'replaced', 'inserted') AS action
FROM later
UNION ALL
SELECT *, 'kept' FROM earlier ANTI JOIN later USING (stationid)
