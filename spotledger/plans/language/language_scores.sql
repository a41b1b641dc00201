-- uses: rule_matches, landed_spots
SELECT description, lang, sum(points)::BIGINT AS score,
       count(*) FILTER (kind = 'title') AS title_hits, count(*) FILTER (kind = 'word') AS word_hits
FROM rule_matches
WHERE kind <> 'keyword' AND description IN (SELECT description FROM landed_spots)
GROUP BY ALL
