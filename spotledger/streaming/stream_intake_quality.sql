-- uses: judged_rows
SELECT make_timestamp(epoch_us(landed_at))::DATE - days::INT AS window_start, count(*) AS rows_read,
       count(*) FILTER (drop_reason = 'empty') AS empty_rows,
       count(*) FILTER (drop_reason = 'incomplete') AS incomplete_rows,
       count(*) FILTER (drop_reason = 'artifact') AS artifact_rows,
       count(*) FILTER (drop_reason = 'unplaced') AS unplaced_rows,
       count(drop_reason) / count(*) AS drop_share
FROM (SELECT *, unnest(range(7)) AS days FROM judged_rows WHERE delivery_id IS NULL)
GROUP BY ALL
