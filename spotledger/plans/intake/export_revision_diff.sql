-- uses: typed_rows
WITH revisions AS (
    SELECT a.delivery_id, a.source_file, b.delivery_id AS previous_id, a.file_text = b.file_text AS same_text
    FROM ranked_deliveries a JOIN ranked_deliveries b ON a.source_file = b.source_file AND b.age = a.age + 1
), spots AS (
    SELECT delivery_id AS id, exported_rate, to_json((line, air_date, market, length_s, exported_rate::TEXT)) AS spot,
           row_number() OVER (PARTITION BY delivery_id, line, air_date, market, length_s, exported_rate) AS copy
    FROM typed_rows
    WHERE drop_reason IS NULL AND delivery_id IS NOT NULL
), paired AS (
    SELECT delivery_id, count(*) AS pairs
    FROM revisions
    JOIN spots a ON a.id = delivery_id
    JOIN spots b ON b.id = previous_id AND a.spot = b.spot AND a.copy = b.copy
    GROUP BY ALL
), totals AS (
    SELECT id, count(*) AS spots, sum(exported_rate) AS gross FROM spots GROUP BY ALL
)
SELECT revisions.*, coalesce(pairs, 0) AS unchanged,
       coalesce(a.spots, 0) - unchanged AS added, coalesce(b.spots, 0) - unchanged AS removed,
       coalesce(a.gross, 0) - coalesce(b.gross, 0) AS gross_change
FROM revisions
LEFT JOIN paired USING (delivery_id)
LEFT JOIN totals a ON a.id = delivery_id
LEFT JOIN totals b ON b.id = previous_id
