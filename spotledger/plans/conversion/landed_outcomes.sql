-- The final manifest of resume_batch, apart from the attempt that recorded each order.
-- uses: drop_audit, billed_spots
SELECT source_file,
       CASE WHEN no_valid_rows THEN 'no_valid_rows' WHEN count(row_no) = 0 THEN 'invalid_terms' END AS error_code,
       count(row_no) AS spots, coalesce(sum(gross_rate), 0) AS total_gross
FROM drop_audit LEFT JOIN billed_spots USING (source_file)
GROUP BY source_file, no_valid_rows
