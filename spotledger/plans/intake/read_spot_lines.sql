-- uses: delivery_records
SELECT * EXCLUDE (delivery_id)
FROM delivery_records
WHERE delivery_id IN (SELECT delivery_id FROM ranked_deliveries WHERE age = 1)
