-- uses: judged_rows
WITH paced AS (
    SELECT *, epoch_us(landed_at) - epoch_us(lag(landed_at) OVER (PARTITION BY source_file ORDER BY landed_at)) AS pause
    FROM judged_rows
    WHERE delivery_id IS NULL
)
SELECT source_file, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS rows_read,
       count(*) - count(drop_reason) AS spots
FROM (SELECT *, count(*) FILTER (pause > 3600000000) OVER (PARTITION BY source_file ORDER BY landed_at) AS load_no
      FROM paced)
GROUP BY source_file, load_no
