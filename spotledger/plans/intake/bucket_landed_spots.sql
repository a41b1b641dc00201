SELECT source_file, count(*) AS rows_landed, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM raw_spots
GROUP BY source_file
