-- uses: judged_rows
SELECT source_file, count(*) AS rows_read,
       count(*) FILTER (drop_reason = 'empty') AS empty_rows,
       count(*) FILTER (drop_reason = 'incomplete') AS incomplete_rows,
       count(*) FILTER (drop_reason = 'artifact') AS artifact_rows,
       count(*) FILTER (drop_reason = 'unplaced') AS unplaced_rows,
       count(*) - count(drop_reason) AS rows_kept, count(*) = count(drop_reason) AS no_valid_rows
FROM judged_rows
WHERE delivery_id IS NULL
GROUP BY ALL
