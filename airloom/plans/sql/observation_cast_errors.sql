-- The cells that are neither blank nor a valid time or number.
SELECT record_no, column_name, cell
FROM (
    UNPIVOT observation_csv ON COLUMNS(* EXCLUDE (record_no, stationid, remark))
    INTO NAME column_name VALUE cell
), LATERAL (SELECT trim(cell, ' ') AS bare)
WHERE bare <> '' AND NOT CASE
    WHEN column_name = 'obsdate' THEN
        regexp_full_match(bare, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
        AND bare[1:4] <> '0000' AND bare[12:13] < '24' AND try_cast(bare AS TIMESTAMP) IS NOT NULL
    ELSE regexp_full_match(bare, 'NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
END
