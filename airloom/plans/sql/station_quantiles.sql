-- Each station's cut points, read off the sorted list of its values.
WITH series AS (
    SELECT stationid, measure, count(value) AS n, list(value ORDER BY value NULLS LAST) AS sorted
    FROM $measure_values
    WHERE stationid IS NOT NULL
        AND measure IN ('no', 'nox', 'nmhc', 'ch4', 'thc', 'sp', 'ws', 'temp', 'hum')
    GROUP BY ALL
), cuts AS (
    SELECT
        stationid, measure, n, fifths,
        fifths * greatest(n - 1, 0) AS scaled,
        sorted[scaled // 5 + 1] AS below,
        sorted[(scaled + 4) // 5 + 1] AS above,
        (scaled - scaled // 5 * 5) / 5 AS part,
        if(below = above, below, below * (1 - part) + above * part) AS cut
    FROM series, range(1, 5) AS wanted(fifths)
)
SELECT
    stationid, measure, n,
    max(cut) FILTER (fifths = 1) AS q20,
    max(cut) FILTER (fifths = 2) AS q40,
    max(cut) FILTER (fifths = 3) AS q60,
    max(cut) FILTER (fifths = 4) AS q80
FROM cuts
GROUP BY ALL
