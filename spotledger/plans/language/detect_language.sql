-- uses: detected_languages, landed_spots
SELECT description, detected_lang AS lang, score, tied, count(*) AS spots
FROM landed_spots JOIN detected_languages ON text IS NOT DISTINCT FROM description
GROUP BY ALL
