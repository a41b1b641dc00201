-- uses: ranked_deliveries
SELECT source_file, delivery_id, arrived_at, strlen(file_text) AS size_bytes,
       count(*) OVER (PARTITION BY source_file) AS deliveries
FROM ranked_deliveries
QUALIFY age = 1
