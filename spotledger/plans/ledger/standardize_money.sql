WITH bare AS (
    SELECT sheet_file, row_no,
           [regexp_replace(translate(cell, '$,', ''), '[\s\v\x85\pZ]', '', 'g')
               FOR cell IN [gross_rate, spot_value, broker_fees, station_net]] AS cells
    FROM sheet_rows
), read AS (
    SELECT *, [if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
                  try_cast(cell AS DECIMAL(24, 10)), NULL) FOR cell IN cells] AS amounts
    FROM bare
)
SELECT sheet_file, row_no, coalesce(amounts[1], 0) AS gross_rate, coalesce(amounts[2], 0) AS spot_value,
       coalesce(amounts[3], 0) AS broker_fees, coalesce(amounts[4], 0) AS station_net,
       len([i FOR i IN [1, 2, 3, 4] IF amounts[i] IS NULL AND cells[i] NOT IN ('', '-', 'N/A')])::INT AS unreadable
FROM read
