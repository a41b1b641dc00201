-- uses: converted_rows
SELECT * EXCLUDE (delivery_id)
FROM converted_rows
WHERE delivery_id IN (SELECT delivery_id FROM ranked_deliveries WHERE age = 1)
