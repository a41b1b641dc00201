-- uses: landed_spots
WITH checked AS (
    SELECT source_file, row_no,
           if(numbers[1] IS NULL, id_contrattirighe, NULL) AS line,
           if(numbers[2] IS NULL, textbox14, NULL) AS spot_no,
           if(numbers[3] IS NULL, duration3, NULL) AS length,
           if(numbers[4] IS NULL, importo2, NULL) AS rate,
           if(air_date IS NULL, dateschedule, NULL) AS date,
           if(time_in = '' OR time_out = '', timerange2, NULL) AS time,
           if(timerange2 LIKE '%-%-%', timerange2, NULL) AS extra_hyphen
    FROM landed_spots
)
SELECT source_file, problem, raw_value, count(*) AS spots, min(row_no) AS first_row_no
FROM checked UNPIVOT (raw_value FOR problem IN (line, spot_no, length, rate, date, time, extra_hyphen))
GROUP BY ALL
