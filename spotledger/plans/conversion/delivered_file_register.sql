-- uses: process_batch, convert_exports
WITH totals AS (
    SELECT source_file, count(*) AS spots, sum(gross_rate) AS gross FROM convert_exports GROUP BY source_file
)
SELECT source_file, error_code,
       if(success, 'processed_' || source_file[:-5] || '.xlsx', NULL) AS file_name,
       'workbooks/' || file_name AS output_path,
       coalesce(spots, 0) AS spots,
       coalesce(gross, 0)::DECIMAL(38, 10) AS total_gross
FROM process_batch LEFT JOIN totals USING (source_file)
