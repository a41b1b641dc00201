-- uses: process_batch
SELECT grouping(batch_id) = 1 AS is_total, batch_id, count(source_file) AS files,
       count(*) FILTER (success) AS succeeded, count(*) FILTER (NOT success) AS failed,
       coalesce(sum(rows_written), 0)::BIGINT AS rows_written,
       if(files = 0, 0, 100 * succeeded / files) AS success_pct
FROM (SELECT batch_id, source_file, success, rows_written FROM process_batch FULL JOIN batch_settings USING (batch_id))
GROUP BY ROLLUP (batch_id)
