-- uses: delivery_outcomes, converted_rows
SELECT delivery_id, o.source_file, error_code, count(row_no) AS spots, coalesce(sum(gross_rate), 0) AS total_gross,
       in_force
FROM delivery_outcomes o LEFT JOIN converted_rows USING (delivery_id)
GROUP BY ALL
