-- uses: landed_spots, rule_matches
SELECT description, min(landed_at) AS first_seen, first(source_file ORDER BY landed_at, source_file) AS first_order,
       max(landed_at) AS last_seen, count(*) AS spots
FROM landed_spots
WHERE description IS NOT NULL
  AND description NOT IN (SELECT description FROM rule_matches WHERE kind IN ('title', 'word'))
GROUP BY ALL
