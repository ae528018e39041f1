-- Every station id of either table, with how it occurs in both.
WITH ids AS (
    SELECT
        stationid,
        count(*) FILTER (side = 'reading') AS readings,
        count(*) FILTER (side = 'listing') AS listings,
        min(obsdate) AS first_obsdate,
        max(obsdate) AS last_obsdate
    FROM (
        SELECT stationid, obsdate, 'reading' AS side FROM observations
        UNION ALL
        SELECT stationid, NULL, 'listing' FROM stations
    )
    WHERE stationid IS NOT NULL
    GROUP BY stationid
)
SELECT
    stationid, readings, listings,
    CASE
        WHEN listings > 1 THEN 'repeated'
        WHEN listings = 0 THEN 'unlisted'
        WHEN readings = 0 THEN 'idle'
        ELSE 'ok'
    END AS status,
    first_obsdate, last_obsdate,
    CASE WHEN listings = 0 AND regexp_full_match(stationid, '[0-9]{1,7}')
        AND lpad(stationid, 8, '0') IN (SELECT stationid FROM stations)
        THEN lpad(stationid, 8, '0')
    END AS likely_stationid
FROM ids
