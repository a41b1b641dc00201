-- The verdict on every delivery.
-- uses: judged_rows, checked_entries
WITH counts AS (
    SELECT delivery_id, count(*) AS rows_read, count(*) FILTER (drop_reason IS NULL) AS rows_kept
    FROM judged_rows
    GROUP BY ALL
), judged AS (
    SELECT delivery_id, source_file, o.age, batch_id,
           CASE WHEN len(names) = 0 THEN 'empty_file'
                WHEN len(missing) > 0 THEN 'missing_columns'
                WHEN coalesce(rows_kept, 0) = 0 THEN 'no_valid_rows'
                WHEN errors IS DISTINCT FROM '' THEN 'invalid_terms' END AS error_code,
           coalesce(counts.rows_read, 0) AS rows_read,
           if(error_code IS NULL, rows_kept, 0) AS rows_written
    FROM delivery_outlines o
    LEFT JOIN counts USING (delivery_id)
    LEFT JOIN (FROM checked_entries WHERE age = 1) USING (source_file)
)
SELECT *, coalesce(age = min(age) FILTER (error_code IS NULL) OVER (PARTITION BY source_file), false) AS in_force
FROM judged
