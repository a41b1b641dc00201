-- Those rows with their values read. `numbers` holds line, spot number, length and rate, null where unreadable.
-- uses: judged_rows
WITH pieces AS (
    SELECT *,
           [if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   AND abs(try_cast(trim(text) AS DOUBLE)) < 1e14, trim(text), NULL)
               FOR text IN [split_part(replace(id_contrattirighe, ',', ''), '.', 1),
                            split_part(replace(textbox14, ',', ''), '.', 1),
                            duration3,
                            translate(importo2, '$,', '')]] AS numbers,
           regexp_extract(dateschedule, '^(\d\d?)/(\d\d?)/(\d{4}|\d\d)$', ['m', 'd', 'y']) AS us,
           [[try_cast(part.h AS INT), try_cast(part.m AS INT), coalesce(try_cast(part.s AS INT), 0),
             CASE upper(part.half) WHEN 'AM' THEN 0 WHEN 'PM' THEN 12 END]
               FOR part IN [regexp_extract(regexp_replace(split_part(timerange2, '-', i), '[\s\v\x85\pZ]', ' ', 'g'),
                                           '^ *(\d\d?):(\d\d?)(?::(\d\d?))?(?: +([AaPp][Mm]))? *$',
                                           ['h', 'm', 's', 'half']) FOR i IN [1, 2]]] AS clocks
    FROM judged_rows
), read AS (
    SELECT *,
           coalesce(numbers[3]::DOUBLE, 0) AS measured_s,
           [CASE WHEN c[2] > 59 OR c[3] > 59 THEN NULL
                 WHEN c[4] IS NULL AND c[1] < 24 THEN c[1] * 3600 + c[2] * 60 + c[3]
                 WHEN c[1] BETWEEN 1 AND 12 THEN (c[1] % 12 + c[4]) * 3600 + c[2] * 60 + c[3] END
               FOR c IN clocks] AS block
    FROM pieces
)
SELECT read.* EXCLUDE (us, clocks, measured_s),
       trunc(coalesce(numbers[1]::DOUBLE, 0))::BIGINT AS line,
       trunc(coalesce(numbers[2]::DOUBLE, 0))::BIGINT AS spot_no,
       if(measured_s < 15, trunc(measured_s), round_even(measured_s / 15, 0) * 15)::BIGINT AS length_s,
       coalesce(try_cast(numbers[4] AS DECIMAL(24, 10)), 0) AS exported_rate,
       try_cast(CASE WHEN us.y <> '' THEN concat(if(length(us.y) = 2, '20', ''), us.y, '-', us.m, '-', us.d)
                     WHEN regexp_full_match(dateschedule, '\d{4}-\d\d-\d\d') THEN dateschedule END AS DATE) AS air_date,
       coalesce((TIME '00:00:00' + to_seconds(block[1]))::VARCHAR, '') AS time_in,
       coalesce((TIME '00:00:00' + to_seconds(block[2]))::VARCHAR, '') AS time_out,
       coalesce(market_code, nome2) AS market,
       airtimep AS program,
       bookingcode2 AS media,
       rowdescription AS description
FROM read LEFT JOIN market_map ON market_name = nome2
