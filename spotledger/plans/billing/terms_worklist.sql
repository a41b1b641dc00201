-- uses: landed_spots, validate_order_terms
SELECT source_file, coalesce(errors, 'no_terms') AS problems, min(landed_at) AS waiting_since, count(*) AS spots,
       sum(exported_rate) AS exported_gross
FROM landed_spots LEFT JOIN validate_order_terms USING (source_file)
WHERE is_valid IS NOT TRUE
GROUP BY ALL
