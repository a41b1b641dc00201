-- A delivery in a table can always be read, so only terms can be lacking.
-- uses: delivery_outcomes
SELECT delivery_id, source_file, error_code, 'terms' AS waits_for, 1 AS attempts, rows_read, age = 1 AS is_latest
FROM delivery_outcomes
WHERE error_code = 'invalid_terms'
