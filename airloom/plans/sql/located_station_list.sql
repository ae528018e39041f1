-- The raw station list with the coordinates found in each geolocation.
WITH tokens AS (
    SELECT *, regexp_extract(
        regexp_replace(
            translate(geolocation, '０１２３４５６７８９', '0123456789'), '[\pZ\t-\r\x85]', ' ', 'g'
        ),
        '^ *\(? *([0-9.-]+) *, *([0-9.-]+)', ['a', 'b']
    ) AS pair
    FROM station_info
), numbers AS (
    SELECT
        *, try_cast(pair.a AS DOUBLE) AS a, try_cast(pair.b AS DOUBLE) AS b,
        CASE
            WHEN a IS NULL OR b IS NULL THEN NULL
            WHEN abs(a) > 90 AND abs(b) <= 90 THEN [b, a]
            ELSE [a, b]
        END AS lat_lon
    FROM tokens
)
SELECT stationid, stationname, geolocation, lat_lon[1] AS lat, lat_lon[2] AS lon FROM numbers
