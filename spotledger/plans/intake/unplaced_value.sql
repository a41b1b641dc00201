-- uses: typed_rows
SELECT source_file, line, count(*) - count(drop_reason) AS placed, count(drop_reason) AS unplaced,
       sum(if(drop_reason IS NULL, exported_rate, 0)) AS placed_gross,
       sum(if(drop_reason IS NULL, 0, exported_rate)) AS unplaced_gross,
       placed / count(*) AS fill_rate
FROM typed_rows
WHERE delivery_id IS NULL AND coalesce(drop_reason, 'unplaced') = 'unplaced'
GROUP BY source_file, line
HAVING unplaced > 0
