-- uses: delivery_outcomes, validate_order_terms, resolve_order_terms
WITH files AS (
    SELECT source_file, batch_id, error_code, rows_read, rows_written FROM delivery_outcomes WHERE age = 1
    UNION ALL
    SELECT source_file, batch_id, 'file_not_found', 0, 0
    FROM resolve_order_terms
    WHERE source_file NOT IN (SELECT source_file FROM ranked_deliveries UNION SELECT source_file FROM raw_spots)
)
SELECT source_file, batch_id, error_code IS NULL AS success, error_code,
       CASE error_code
           WHEN 'file_not_found' THEN 'No export of this name was delivered.'
           WHEN 'empty_file' THEN 'The file ends before its column names.'
           WHEN 'missing_columns' THEN 'Required columns are missing: ' || array_to_string(missing, ',')
           WHEN 'no_valid_rows' THEN 'No row is an aired spot.'
           WHEN 'invalid_terms' THEN coalesce('Invalid terms: ' || errors, 'No terms were entered.')
       END AS error_message,
       rows_read, rows_written
FROM files
LEFT JOIN validate_order_terms USING (source_file)
LEFT JOIN (FROM delivery_outlines WHERE age = 1) USING (source_file)
