-- uses: ranked_deliveries
SELECT delivery_id, d.source_file, entry_id, (epoch_us(entered_at) - epoch_us(arrived_at)) // 1000000 AS wait_s
FROM ranked_deliveries d
LEFT JOIN order_terms t
    ON t.source_file = d.source_file AND entered_at BETWEEN arrived_at AND arrived_at + INTERVAL 48 HOUR
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY entered_at, entry_id) = 1
